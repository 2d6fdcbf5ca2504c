"""Operations of a language-model training-data pipeline over tables of documents and vectors.

Quality scoring, exact and near de-duplication, source mixing, packing, sharding, language
identification, main-text extraction, vector search and compressed token files. Each module holds
one operator with a general interface; ``tessera.llm.queries`` applies them to stored tables.
"""
