"""Token counts per section, from one encoding of each whole document.

A document is encoded once, as a model would see it, with the character span of
every token.  Token spans are then joined to section spans.  A token that crosses
a section bound is given to one section by a stated rule, so the sections of a
document always add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.tokens import span_encoder

RULES = ("first", "most")
SCHEMA = "doc_id long, section int, start long, end long, n_tokens long"


def line_starts(text: str) -> list[int]:
    """Start of each line; a line break belongs to the line it ends."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def owners(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """For each token span the index of its section.

    ``first``: the section with the token's first character.  ``most``: the one
    with most of its characters, the earlier one when equal.
    """
    section = np.searchsorted(starts, spans[:, 0], "right") - 1
    if rule == "most":
        last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), "right") - 1
        for k in np.flatnonzero(last > section):
            bounds = np.r_[spans[k, 0], starts[section[k] + 1 : last[k] + 1], spans[k, 1]]
            section[k] += int(np.diff(bounds).argmax())
    return section


def joined_fields(df: DataFrame, id_column: str, fields: list[str], separator: str = "\n") -> DataFrame:
    """One text per row from several columns, with the start of each field; null
    fields are empty.  A separator belongs to the field before it."""
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    starts, at = [F.lit(0)], F.lit(0)
    for value in values[:-1]:
        at = at + F.length(value) + len(separator)
        starts.append(at)
    return df.select(
        F.col(id_column).alias("doc_id"), F.concat_ws(separator, *values).alias("text"), F.array(*starts).alias("starts")
    )


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first") -> DataFrame:
    """Tokens per section of every whole text.

    ``docs`` has ``doc_id``, ``text`` and optionally ``starts``, the ascending
    start offsets of the sections (the first is 0); without it, sections are
    lines.  Returns ``doc_id``, ``section`` (from 0), ``start``, ``end`` (code
    points, end exclusive) and ``n_tokens``.  A null or empty text has one empty
    section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    columns = ["doc_id", "text"] + (["starts"] if "starts" in docs.columns else [])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spans_of = span_encoder(tokenizer).spans
        for batch in batches:
            ids, texts = batch["doc_id"].astype("Int64").array, batch["text"].fillna("")
            given = batch["starts"] if "starts" in batch else map(line_starts, texts)
            found = []
            for text, starts in zip(texts, given):
                starts = np.asarray(starts, np.int64)
                tokens = np.bincount(owners(spans_of(text), starts, rule), minlength=len(starts))
                found.append((np.arange(len(starts)), starts, np.r_[starts[1:], len(text)], tokens))
            if found:
                section, start, end, tokens = (np.concatenate(x) for x in zip(*found))
                of = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                yield pd.DataFrame({"doc_id": ids[of], "section": section, "start": start, "end": end, "n_tokens": tokens})

    return docs.select(*columns).mapInPandas(count, SCHEMA)
