-- Whether each raw user's street line and postal code have the strict form.
-- uses: record_values
SELECT record_no, suffix(street.value ->> '$', 'Street') AS street_ok,
       regexp_matches(code.value ->> '$', '^[0-9]{5}') AS postal_ok, street_ok AND postal_ok AS is_valid
FROM record_values street JOIN record_values code USING (record_no, resource_type, json_type)
WHERE resource_type = 'users' AND json_type = 'string'
  AND street.place = ['address', 'address'] AND code.place = ['address', 'postalCode']
