-- Each line of each housing file, dated by its position.
WITH files AS (SELECT series_name, regexp_split_to_array(content, '\r?\n') AS parts FROM housing_files),
     numbered AS (
         SELECT series_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS place, len(parts) AS last_place
         FROM files
     )
SELECT series_name,
       (DATE '1986-01-01' + to_months(place::INT - 1))::DATE AS month,
       CASE WHEN regexp_full_match(line, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(line AS DOUBLE))
            THEN try_cast(line AS DOUBLE) END AS housing_index
FROM numbered
WHERE month >= DATE '2005-01-01' AND NOT (place = last_place AND line = '')
