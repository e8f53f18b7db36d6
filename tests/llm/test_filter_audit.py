"""What filters remove in each order, against applying them one after the other."""

import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmetry.llm import filter_audit

from .samples import ODD_TEXTS, documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def applied_in_turn(docs, labels):
    """Every order of the filters, applied document by document."""
    first, checked, result = {}, [], {}
    for doc in docs:
        text = doc.text or ""
        first[text] = min(first.get(text, doc.doc_id), doc.doc_id)
    for doc in docs:
        text = doc.text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc.doc_id}
        quality, toxic = labels.get(doc.doc_id, (0, 0))
        checked.append((doc.source or "", fails, quality == 1, toxic == 1))
    for part in {c[0] for c in checked}:
        mine, removals = [c for c in checked if c[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            alive = mine
            for step, name in enumerate(order, 1):
                gone, alive = [c for c in alive if c[1][name]], [c for c in alive if not c[1][name]]
                failing = [c for c in mine if c[1][name]]
                removals[name] += len(gone)
                result[part, "".join(order), step] = [len(alive), len(gone), len(failing) - len(gone), sum(sum(c[1].values()) == 1 for c in failing),
                                                      sum(c[2] for c in gone), sum(c[3] for c in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return result


def test_every_order_equals_filters_applied_in_turn(spark):
    texts = [prose(i, 150 + 10 * i) for i in range(12)] * 2 + [prose(3, 300).upper(), "a $ b", *ODD_TEXTS]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 2)))
    known = {i: (i % 2 if i % 5 else None, i % 3) for i in range(0, 30, 2)}
    labels = spark.createDataFrame([(i, *v) for i, v in known.items()], "doc_id bigint, quality int, toxic int")
    rows = filter_audit.audit(spark, docs, labels).collect()
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows}
    assert len(found) == len(rows) and found == applied_in_turn(docs.collect(), known)


def test_labels_may_be_missing_or_repeated(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(3, 0, 1), (3, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    steps = filter_audit.audit(spark, docs, labels).where("filter_order = 'BCDEA'").groupBy("part")
    lost = steps.agg(F.sum("removed") + F.min("kept"), F.sum("good_lost"), F.sum("toxic_lost")).collect()
    assert {r[0]: tuple(r)[1:] for r in lost} == {"web": (len(ODD_TEXTS) + 1, 2, 2), "": (1, 0, 0)}
    assert filter_audit.audit(spark, docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000, 12345])
def test_carry_save_counts_equal_plain_ones(n):
    words = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
    assert filter_audit.positional_popcount(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]
