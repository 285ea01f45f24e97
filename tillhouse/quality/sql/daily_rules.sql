-- The rules of the daily specs, in the order in which they are reported.
SELECT resource_type, generate_subscripts(map_keys(rules), 1) AS rule_no,
       unnest(map_keys(rules)) AS key_path, unnest(map_values(rules)) AS check_name
FROM (VALUES
    ('users', MAP {'$': 'object', 'id': 'integer', 'firstName': 'text', 'lastName': 'text', 'age': 'positive_integer',
                   'gender': 'text', 'address': 'object', 'address.address': 'text', 'address.city': 'not_empty',
                   'address.postalCode': 'text'}),
    ('products', MAP {'$': 'object', 'id': 'integer', 'title': 'text', 'category': 'text', 'brand': 'text',
                      'price': 'positive_float'}),
    ('carts', MAP {'$': 'object', 'id': 'integer', 'products': 'object', 'products.id': 'integer',
                   'products.quantity': 'positive_integer', 'products.price': 'positive_float', 'userId': 'integer'})
) specs(resource_type, rules)
