SELECT request_id, pos, library_json,
       CASE WHEN descriptor IS NULL THEN 'malformed'
            WHEN clean_kind NOT IN ('maven', 'pypi', 'cran') THEN if(clean_kind = kind, NULL, 'odd_key')
            WHEN json_type(first_value) <> 'VARCHAR' THEN 'not_text'
            WHEN len(json_keys(descriptor)) > 1 THEN 'keys_lost' END AS warning
FROM specs
