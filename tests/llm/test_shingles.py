import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketfeed.llm import shingles
from marketfeed.llm.shingles import shingle_sets


def plain(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\t\x1c", max_size=40), max_size=6), st.integers(1, 5), st.sampled_from([1, 20, 1 << 17]))
def test_sets_match_plain_ones(texts, k, group):
    size, shingles.GROUP_BYTES = shingles.GROUP_BYTES, group
    got = shingle_sets([t and t.encode() for t in texts], k)
    shingles.GROUP_BYTES = size
    want = [plain(t, k) for t in texts]
    assert [len(g) for g in got] == [len(w) for w in want]
    for a, x in zip(got, want):
        assert (a[1:] > a[:-1]).all()
        for b, y in zip(got, want):
            assert len(set(a.tolist()) & set(b.tolist())) == len(x & y)
