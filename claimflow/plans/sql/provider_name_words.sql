-- Occurrences of each word of provider names, split at single spaces.
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(prv_first_name, ' ')) AS word
      FROM medical_lines WHERE prv_first_name IS NOT NULL)
WHERE word <> '' GROUP BY word
