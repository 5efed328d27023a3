"""Table schemas for the corpus warehouse."""

from siftmill.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality INT")
EMBEDDINGS = Table("embeddings", "vec_id BIGINT, embedding ARRAY<DOUBLE>")
