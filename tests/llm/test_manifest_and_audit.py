"""Row proofs, filter orders and near-duplicate vectors against brute-force versions, on odd rows too."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import filter_audit, merkle, vector_dedup


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(leaves, arity):
    """The top of a tree and each leaf's siblings, level by level."""
    proofs, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, place in zip(proofs, at, strict=True):
            run = runs[place // arity]
            proof.append(("".join(run[: place % arity]), "".join(run[place % arity + 1 :])))
        nodes, at = ["".join(map(str, run)) for run in runs], [place // arity for place in at]
        nodes = list(map(_hash, nodes))
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [16, 3])
def test_proofs_equal_a_tree_built_in_memory(spark, arity):
    rows = [(i, "large", f"text {i}") for i in range(300)] + [(i, None, "") for i in range(17)] + [(5, "é", None), (None, "", "x")]
    rows += [(7, "large", "text 7"), (7, "large", "another text"), (None, "large", None)]
    # Columns of these names are made inside too, or replaced.
    frame = spark.createDataFrame([(*r, "p", 1) for r in rows], "key long, source string, text string, part string, proof int")
    frame = frame.withColumn("leaf", merkle.row_digest("key", "text"))
    found = merkle.with_proofs(frame, "source", "key", arity=arity)
    assert found.columns == ["key", "source", "text", "part", "leaf", "subroot", "root", "proof"]

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for key, source, text in rows:
        parts.setdefault(source, []).append((key is not None, key or 0, _hash(written(key) + written(text))))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _climb([leaf for *_, leaf in sorted(parts[s])], arity) for s in order}
    root, upper = _climb([trees[s][0] for s in order], arity)
    want = Counter()
    for source, above in zip(order, upper, strict=True):
        for (known, key, leaf), own in zip(sorted(parts[source]), trees[source][1], strict=True):
            want[(key if known else None, source, leaf, trees[source][0], root, tuple(own + above))] += 1
    got = Counter((r.key, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect())
    assert got == want

    changed = F.when(F.col("key") == 3, merkle.row_digest("key", "source")).otherwise(F.col("leaf"))
    folded = found.select("key", (merkle.folded_root(changed, F.col("proof")) == F.col("root")).alias("same"))
    assert {r.key for r in folded.filter("not same").collect()} == {3}


def test_a_single_row_is_the_root_and_no_rows_have_none(spark):
    frame = spark.createDataFrame([(1, "a", "x")], "key long, source string, leaf string")
    (row,) = merkle.with_proofs(frame, "source", "key").collect()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])
    assert merkle.with_proofs(frame.limit(0), "source", "key").count() == 0


def test_swaps_pass_through_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for depth in filter_audit.adjacent_swaps(n):
            order[depth : depth + 2] = order[depth + 1], order[depth]
            seen.add(tuple(order))
        assert len(seen) == len(set(permutations(range(n)))) == len(filter_audit.adjacent_swaps(n)) + 1


# Invented texts that break the rules alone and together.
CLEAN = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, CLEAN, "a"), (2, CLEAN, "b"), (3, CLEAN, "a"), (4, None, "a"), (5, "", "b"), (6, "short #text", None), (7, "the " * 90, "a"),
    (8, CLEAN.upper(), ""), (9, "SHORT", "b"), (10, CLEAN + " 100 %", "a"), (1, CLEAN, "a"), (None, CLEAN, "b"), (None, "alone\x0bagain\x85x", "b"),
    (11, "x" * 200_000, "a"), (12, f"  {CLEAN}\n\n", "b"),
]
LABELS = [(1, 1, 0), (3, 1, 1), (7, 0, 1), (7, 1, None), (9, None, None), (99, 1, 1)]


def test_filter_audit_equals_running_every_order(spark):
    docs = spark.createDataFrame([(*t, 0) for t in TEXTS], "doc_id long, text string, source string, fails int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    parts = {}
    for key, text, source in TEXTS:
        text = text or ""
        words = text.encode().split()
        rank = lambda k: (k is None, k or 0)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": any((t or "") == text and rank(k) < rank(key) for k, t, _ in TEXTS),
        }
        marks = [any(row[0] == key and row[i] == 1 for row in LABELS) for i in (1, 2)]
        parts.setdefault(source or "", []).append(({f for f, failed in fails.items() if failed}, *marks))
    want = {}
    for part, found in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                total[name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in d[0] for d in found) - len(gone), sum(d[0] == {name} for d in found),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
        for key in want:
            if key[0] == part:
                want[key] += (total[key[1][key[2] - 1]],)
    got = [tuple(r) for r in filter_audit.audit_text_filters(docs, labels).collect()]
    assert {r[:3]: r[3:] for r in got} == want and len(got) == len(want)
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0


def _unit(x):
    return x / np.linalg.norm(x)


def _vectors():
    """Families around random directions, from tight to loose ones, and rows that link with nothing."""
    rng = np.random.default_rng(7)
    rows = []
    for spread in [0.0, 0.1, 0.2, 0.25, 0.3, 0.35] * 5:
        middle = rng.normal(size=32)
        rows += [(middle + rng.normal(size=32) * spread) * 10.0 ** rng.integers(-9, 9) for _ in range(rng.integers(1, 40))]
    rows = [(i, x.tolist()) for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [None, *[1.0] * 31], [float("nan")] * 32, [float("inf")] * 32, [1.0] * 3]
    return rows + [(1, rows[1][1]), (None, rows[1][1]), (None, None)] + [(10_000 + i, x) for i, x in enumerate(odd)]


def test_near_vectors_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BUNDLE_ROWS", 50)  # several blocks to a list
    monkeypatch.setattr(vector_dedup, "QUERY_ROWS", 60)
    monkeypatch.setattr(vector_dedup, "ENTRY_ROWS", 40)
    rows = _vectors()
    good = [i for i, (_, x) in enumerate(rows) if x and len(x) == 32 and None not in x and np.isfinite(x).all() and any(x)]
    units = np.array([_unit(np.array(rows[i][1])) for i in good])
    linked = units @ units.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    want = {i: (key, 0, key) for i, (key, _) in enumerate(rows)}
    for at, i in enumerate(good):
        keys = [rows[good[j]][0] for j in np.flatnonzero(reach[at])]
        want[i] = (rows[i][0], int(linked[at].sum()) - 1, min(k for k in keys if k is not None))
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, key int, home int")
    assert Counter(map(tuple, vector_dedup.near_vectors(frame).collect())) == Counter(want.values())
    assert vector_dedup.near_vectors(frame.limit(0)).count() == 0
    assert [tuple(r) for r in vector_dedup.near_vectors(frame.filter("vec_id = 10000")).collect()] == [(10_000, 0, 10_000)]
