"""The Merkle manifest against a plain recomputation of its trees."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from marketlake.llm import manifest


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top and proofs of a tree, computed level by level."""
    proofs, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, at in zip(proofs, place, strict=True):
            run = at - at % 3
            proof.append(("".join(level[run:at]), "".join(level[at + 1 : run + 3])))
        place = [at // 3 for at in place]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], proofs


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for group, row_id, leaf in rows:
        groups.setdefault(group, []).append((row_id is not None, row_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, branches = tree([trees[name][0] for name in names])
    return {
        (name, leaf): (trees[name][0], root, proof + branch)
        for name, branch in zip(names, branches, strict=True)
        for (*_, leaf), proof in zip(sorted(groups[name]), trees[name][1], strict=True)
    }


def check(spark, rows: list[tuple]) -> None:
    df = spark.createDataFrame(rows, "group_name string, row_id long, leaf string").repartition(5)
    built = manifest.build_manifest(spark, df)
    folded = manifest.fold(F.col("leaf"), F.col("proof")).alias("folded")
    changed = manifest.fold(F.sha2("leaf", 256), F.col("proof")).alias("changed")
    found = built.select("*", folded, changed, manifest.proof_digest(F.col("proof")).alias("digest")).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for row in found:
        subroot, root, proof = want[row.group_name, row.leaf]
        assert (row.subroot, row.root) == (subroot, root)
        assert [(bytes(s.before).hex(), bytes(s.after).hex()) for s in row.proof] == proof
        assert row.folded == root and row.changed != root
        assert row.digest == sha("".join(a + b for a, b in proof))


def test_groups_of_many_sizes(spark):
    sizes = {None: 2, "": 1, "a": 3, "b": 4, "é": 27, "-": 28, "long": 2200}
    check(spark, [(g, i * 7 % n, sha(f"{g} {i}")) for g, n in sizes.items() for i in range(n)])


def test_a_single_row_is_its_own_root(spark):
    check(spark, [("only", None, sha("row"))])


def test_missing_and_repeated_ids_and_no_rows(spark):
    check(spark, [("a", None, sha("x")), ("a", None, sha("y")), ("a", 4, sha("z")), ("a", 4, sha("w"))])
    empty = spark.createDataFrame([], "group_name string, row_id long, leaf string, more int")
    built = manifest.build_manifest(spark, empty)
    assert built.columns == ["group_name", "row_id", "leaf", "more", "subroot", "root", "proof"] and built.isEmpty()


def test_row_hash(spark):
    df = spark.createDataFrame([(12, None, "é\n")], "a long, b string, c string")
    (found,) = df.select(manifest.row_hash([F.col(c) for c in "abc"])).first()
    assert found == sha("2:12-3:é\n")
