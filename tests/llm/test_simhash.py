"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash

from barwise.llm import simhash

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Component of each index, all pairs compared."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_all_pairs_on_odd_rows(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Å å", "x" * 5000]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(draw.randrange(3, 900))]
        texts += [" ".join(base), "\n".join(base), " ".join([*base, "end"]), " ".join(base[:-1])]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id here", None), (None, "no id here", None)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    prints = [plain_fingerprint(t) for t in texts]
    expected = dict(enumerate(plain_groups(prints)))
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected
    assert {r.doc_id: r.fingerprint for r in got if r.doc_id is not None} == {i: f"{p:016x}" for i, p in enumerate(prints)}


def test_links_join_exactly_the_fingerprints_within_the_distance(spark):
    draw = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.choice((1, 2, 2, 3))))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    distinct = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    from barwise.llm.components import connected_components
    for bits in (1, 2):
        found = {r.node: r.component for r in connected_components(simhash.links(distinct, bits)).collect()}
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= bits:
                    assert found[signed[i]] == found[signed[j]]
    assert simhash.links(distinct, 0).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (1, "A b c d"), (2, "quite another text"), (None, "a b c d")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in simhash.drop_near_duplicates(docs).collect()) == [0, 1, 2]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "quite another text"), (3, "quite another text")],
        "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(1, "a b c d"), (2, "quite another text")]
