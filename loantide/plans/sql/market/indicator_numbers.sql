-- Indicator records with a valid month; value is null unless the text is a finite decimal number.
SELECT item_code1,
       try_strptime(obs_month || '01', '%Y%m%d')::DATE AS month,
       CASE WHEN regexp_full_match(data_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(data_value AS DOUBLE))
            THEN try_cast(data_value AS DOUBLE) END AS value
FROM macro_indicators
WHERE regexp_full_match(obs_month, '(19|20)[0-9]{2}(0[1-9]|1[0-2])')
