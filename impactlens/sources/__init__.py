"""Reading, validating and curating the corpus tables."""

from impactlens.sources.reader import Corpus, SchemaMismatch, load_corpus, read_table

__all__ = ["Corpus", "SchemaMismatch", "load_corpus", "read_table"]
