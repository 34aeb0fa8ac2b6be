if(count(DISTINCT [$input]) > 1, '$input', NULL)
