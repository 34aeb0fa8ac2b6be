if($input IS DISTINCT FROM lag($input) OVER (PARTITION BY unique_id ORDER BY archive_day),
   '$input', NULL)
