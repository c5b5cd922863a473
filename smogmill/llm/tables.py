"""Input table schemas for a corpus. Tables are stored as `<name>.parquet` in a single directory."""

from smogmill.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = InputTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})
