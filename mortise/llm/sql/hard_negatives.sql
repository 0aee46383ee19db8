WITH labelled AS (FROM embeddings)
FROM ({{triples_of_labelled_vectors}})
