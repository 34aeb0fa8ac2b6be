list_distinct(list_filter(
  list_transform(string_split(tag_list, ','), lambda x: lower(trim(x, ' '))), lambda x: x <> ''))
