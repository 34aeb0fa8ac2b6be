if(EXISTS (FROM placeholder_rules WHERE field_name = '$input' AND placeholder = $input), NULL, $input)
