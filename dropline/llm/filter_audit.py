"""Show what each filter of a chain removes, in every order the chain could have.

A document either passes or fails each of five conditions, so a part of the corpus is described by how
many documents show each of the 32 patterns: a tensor with one axis of length two for each filter.
What happens at a step of a chain is a sum over that tensor.  Filters applied before the step must be
passed, the step's own filter is failed or passed, and those still to come take either value.  One
contraction gives these sums for all steps of all orders.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored

FILTERS = "ABCDE"
MEASURES = ["documents", "good", "toxic"]
#: Which entries of an axis a sum takes.
PASS, FAIL, ALL = np.eye(2, dtype=np.int64)[0], np.eye(2, dtype=np.int64)[1], np.ones(2, np.int64)
_SPACE = r"[\x20\x09-\x0D]+"
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: str) -> list[Column]:
    """Whether a text fails each of the filters that look at nothing but the text.

    Fewer than 100 words; fewer than four distinct words in five; more than a tenth capital letters;
    any of the characters ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    return [F.size(words) < 100,
            100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
            F.col(text).rlike("[#$%&*|]")]


def failure_patterns(docs: DataFrame, labels: DataFrame, part: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, pattern, documents, good, toxic): the documents of each part by the filters they fail.

    Bit k of ``pattern`` is set if the k-th of FILTERS rejects the document.  The last one rejects
    texts that a row with a smaller id has as well.  A null text counts as empty, a null part as the
    empty string, and a null id as smaller than all others; of rows with one id and one text, all but
    one are copies.  ``good`` and ``toxic`` count documents that some row of ``labels`` marks so.
    """
    known = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    pattern = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures("text"))), F.lit(0))
    # Written once, so that the texts are read once for all the counts below.
    rows = stored(texts.select("id", "part", pattern.alias("pattern"), F.unhex(F.sha2("text", 256)).alias("same"))
                  .join(known, "id", "left").na.fill(0, ["good", "toxic"]), "filter-failures")
    counts = lambda df, sign: df.groupBy("part", "pattern").agg(
        F.sum(F.lit(sign)).alias("documents"), F.sum(sign * F.col("good")).alias("good"), F.sum(sign * F.col("toxic")).alias("toxic"))
    # The first row of each text passes the last filter; what is left of all rows without those fails it.
    first = rows.groupBy("same").agg(F.min(F.struct("id", "part", "pattern", "good", "toxic")).alias("first")).select("first.*")
    copy = 1 << len(FILTERS) - 1
    copies = counts(rows, 1).unionByName(counts(first, -1)).withColumn("pattern", F.col("pattern") + copy)
    return counts(first, 1).unionByName(copies).groupBy("part", "pattern").agg(*(F.sum(m).alias(m) for m in MEASURES))


def chain_sums(tensor: np.ndarray) -> pd.DataFrame:
    """Each step of each order of the filters, from a 2x2x2x2x2 tensor of counts with MEASURES along a sixth axis."""
    orders = list(permutations(range(len(FILTERS))))
    steps = [(order, at) for order in orders for at in range(len(order))]

    def contract(own: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Sums for every step: ``own`` selects along the step's axis, the others along those of earlier and later filters."""
        chosen = np.empty((len(FILTERS), len(steps), 2), np.int64)
        for row, (order, at) in enumerate(steps):
            for place, axis in enumerate(order):
                chosen[axis, row] = own if place == at else before if place < at else after
        return np.einsum("abcdem,sa,sb,sc,sd,se->sm", tensor, *chosen, optimize=True)

    removed = contract(FAIL, PASS, ALL)
    out = pd.DataFrame({"filter_order": ["".join(FILTERS[k] for k in order) for order, _ in steps], "step": [at + 1 for _, at in steps]})
    out["kept"] = contract(PASS, PASS, ALL)[:, 0]
    out["removed"] = removed[:, 0]
    out["redundant"] = contract(FAIL, ALL, ALL)[:, 0] - removed[:, 0]
    out["unique_fails"] = contract(FAIL, PASS, PASS)[:, 0]
    out["good_lost"], out["toxic_lost"] = removed[:, 1], removed[:, 2]
    own = pd.Series([order[at] for order, at in steps])
    out["shapley"] = out["removed"].groupby(own).transform("sum")
    return out


def _audit(part: pd.DataFrame) -> pd.DataFrame:
    tensor = np.zeros((1 << len(FILTERS), len(MEASURES)), np.int64)
    tensor[part["pattern"].to_numpy()] = part[MEASURES].to_numpy()
    # Bit k of a pattern is axis k, so the axes are read from the lowest bit on.
    steps = chain_sums(tensor.reshape(*[2] * len(FILTERS), len(MEASURES)).transpose(4, 3, 2, 1, 0, 5))
    steps.insert(0, "part", part["part"].iloc[0])
    return steps


def filter_interactions(patterns: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what the step keeps and removes.

    ``redundant`` counts documents that the step's filter rejects but an earlier one removed,
    ``unique_fails`` those that no other filter rejects, and ``shapley`` what the filter removes in all
    orders together.  A part has at most 32 rows in ``patterns``; an empty table has no parts.
    """
    return patterns.groupBy("part").applyInPandas(_audit, STEPS)
