"""Preparation of text and vectors for language-model training.

Modules
-------
words               vectorised hashes of words and word windows (helper)
postings            packed hash postings, dealt to buckets (helper)
storage             intermediate tables in the shared checkpoint folder (helper)
links               connected components of a link table (helper)
near_vectors        near-duplicate vectors by spherical-cap filters
training_order      keyed global order and fixed-stride token shards
trie_bpe            byte-pair encoding over a trie of distinct words
packing             best-fit packing of documents into sequences
secret_scan         secrets, found through a trigram index
personal_data       personal data, by rules and boosted trees
shingle_join        near-duplicate texts by prefixes in several token orders
repeated_passages   removal of passages that occur earlier
top_products        exact highest inner products from sorted lists
language_id         language of a text by a convolutional network on bytes
queries             the operators applied to a folder of tables
"""
