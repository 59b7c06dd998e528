"""Merkle manifest against a plain recomputation, on small invented documents."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, path int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top digest and, for each leaf, the siblings before and after the node on its way up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, k in zip(paths, at):
            first = k // 8 * 8
            path.append((digests[first:k], digests[k + 1 : first + 8]))
        digests, at = [sha("".join(digests[k : k + 8])) for k in range(0, len(digests), 8)], [k // 8 for k in at]
    return digests[0], paths


def expected(rows: list[tuple]) -> dict:
    """Answers by ``doc_id`` for rows of doc_id, text, lang, source and n_chars."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        groups[group].sort(key=lambda r: r[0])
        trees[group] = climb([leaf(r[0], r[3], r[2], r[4], r[1]) for r in groups[group]])
    root, upper = climb([trees[g][0] for g in order])
    out = {}
    for group, above in zip(order, upper):
        subroot, paths = trees[group]
        for (doc_id, text, lang, source, n_chars), path in zip(groups[group], paths):
            if text is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0:
                text_found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            else:
                text_found = text
            node = leaf(doc_id, source, lang, n_chars, text_found)
            for left, right in path + above:
                node = sha("".join(left) + node + "".join(right))
            proof = sha("".join("".join(left + right) for left, right in path + above))
            out[doc_id] = (leaf(doc_id, source, lang, n_chars, text), subroot, root, proof, node, node == root)
    return out


def check(spark, rows: list[tuple]) -> dict:
    """Compare a manifest with the plain one, a third of the documents being found without their capital letters."""
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(4)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, lowered).otherwise(F.col("text"))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.verify_documents(docs, found).collect()}
    assert got == expected(rows)
    return got


def test_roots_and_proofs_equal_a_plain_recomputation(spark):
    texts = ["Mixed Case", None, "", "ÄÖ stays, ABC goes", "no capitals", "X" * 50_000]
    langs = ["de"] * 90 + ["en"] * 9 + ["fr"] + [None] * 17 + ["日本"] * 8 + [""]
    rows = [(7 * k - 50, texts[k % len(texts)], lang, None if k % 5 == 0 else f"s{k % 3}", k if k % 4 else None) for k, lang in enumerate(langs)]
    got = check(spark, rows)
    assert {r[-1] for r in got.values()} == {True, False}


def test_lone_document_is_its_own_root(spark):
    got = check(spark, [(3, "lower", "en", "s", 5)])
    assert got[3][0] == got[3][1] == got[3][2]


def test_repeated_rows_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a", "x1"), (None, "a", "x1"), (1, "a", "x2"), (1, None, "x3")], "key long, tree string, digest string")
    proofs = manifest.merkle_proofs(rows, "tree", "key", "digest").collect()
    assert len(proofs) == 4 and len({p.root for p in proofs}) == 1
    for p in proofs:
        node = p.digest
        for step in p.path:
            node = sha(step.left + node + step.right)
        assert node == p.root
    assert manifest.merkle_proofs(rows.limit(0), "tree", "key", "digest").count() == 0
