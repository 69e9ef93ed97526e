-- Classes reaching the class of all languages through subclass links (set semantics end cycles).
WITH RECURSIVE c(class_id) AS (
  SELECT 'Q34770'
  UNION
  SELECT t.s FROM kg_triples t JOIN c ON t.o = c.class_id WHERE t.p = 'P279'
)
SELECT class_id FROM c
