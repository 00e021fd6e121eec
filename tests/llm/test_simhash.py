import random
import re

import pytest
from xxhash import xxh64_intdigest

from sightline.llm import simhash


def plain_fingerprint(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", small)
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints):
    root = {f: f for f in fingerprints}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in fingerprints:
        for b in fingerprints:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    return {f: find(f) for f in fingerprints}


def test_fingerprints_and_components_of_odd_rows(spark, odd_docs):
    rows = odd_docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    roots = plain_components(set(prints))
    least = {}
    for r, f in zip(rows, prints, strict=True):
        if r.doc_id is not None:
            least[roots[f]] = min(r.doc_id, least.get(roots[f], r.doc_id))
    want = sorted((str(r.doc_id), f"{f:016x}", str(least.get(roots[f]))) for r, f in zip(rows, prints, strict=True))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in simhash.simhash_components(odd_docs).collect()) == want
    assert simhash.simhash_components(odd_docs.limit(0)).count() == 0


def test_long_texts_in_parts(monkeypatch):
    text = " ".join(random.Random(3).choices(["Ab", "c", "dé", "x\x1fy", " "], k=500))
    want = plain_fingerprint(text)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.simhash(text.encode()) % (1 << 64) == want


@pytest.mark.parametrize("crowd", [1, 64])
def test_links_equal_brute_force(spark, monkeypatch, crowd):
    """Chains and clusters of fingerprints a few bits apart, compared in pairs and over shared neighbours."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.add(fp)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                fp ^= 1 << bit
    rows = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.linked_fingerprints(rows).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    neighbours = {p: {p} for p in prints}
    for a, b in links:
        merged = neighbours[a] | neighbours[b]
        for p in merged:
            neighbours[p] = merged
    want = plain_components(prints)
    assert all((want[a] == want[b]) == (b in neighbours[a]) for a in prints for b in prints)
