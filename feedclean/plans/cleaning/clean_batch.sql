WITH pins AS ${survivors}
FROM ${clean_columns pins}
