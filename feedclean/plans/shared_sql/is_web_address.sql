starts_with($input, 'http://') OR starts_with($input, 'https://')
