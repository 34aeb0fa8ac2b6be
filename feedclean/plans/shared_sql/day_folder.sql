strftime($input, 'raw_data/year=%Y/month=%m/day=%d')
