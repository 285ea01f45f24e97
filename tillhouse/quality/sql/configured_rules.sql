-- The rules of the rule table, with those that it implies: the record and each key on a path hold objects.
SELECT spec_name, resource_type, key_path, check_name FROM spec_rules
UNION
SELECT spec_name, resource_type,
       unnest([CASE n WHEN 0 THEN '$' ELSE array_to_string(keys[:n], '.') END FOR n IN range(len(keys))]), 'object'
FROM (SELECT *, string_split(key_path, '.') AS keys FROM spec_rules)
