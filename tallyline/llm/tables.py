"""Corpus table definitions and schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyline.sources.tables import Table

_LONG, _TEXT = LongType(), StringType()


def _table(name: str, **column_types: DataType) -> Table:
    return Table(
        name,
        StructType(
            [
                StructField(column, data_type)
                for column, data_type in column_types.items()
            ]
        ),
    )


DOCUMENTS = _table(
    "documents", doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
)
LABELS = _table("labels", doc_id=_LONG, toxic=IntegerType())
BENCHMARK = _table("benchmark", item_id=_LONG, text=_TEXT)
PAGES = _table("pages", page_id=_LONG, url=_TEXT, html=_TEXT)
EMBEDDINGS = _table("embeddings", vec_id=_LONG, embedding=ArrayType(DoubleType()))
