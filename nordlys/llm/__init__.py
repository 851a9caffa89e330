"""Operations on text corpora for language-model training: cleaning, deduplication,
classification, mixing, packing, token files and nearest-vector search.

``nordlys.llm.queries`` applies every operator to the tables of a folder;
each operator's module states its method and its results on odd input.
"""
