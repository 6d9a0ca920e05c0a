-- Every document's number of words, and the places where it names one of the base licenses.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER following_words = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER following_words = 'public'
             AND lead(word, 2) OVER following_words = 'license' THEN 'gpl' END AS label
    FROM placed
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM labelled WHERE label IS NOT NULL) found USING (doc_id)
GROUP BY doc_id
