-- An instant as a plain UTC timestamp, whatever the session's time zone is.
make_timestamp(epoch_us($input))
