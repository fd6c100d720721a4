"""Which strings of a few texts repeat, and how much of the texts is sorted for it."""

import numpy as np

from lineagekit.llm import suffixes


def test_only_parts_that_repeat_are_sorted(monkeypatch):
    # Random bytes made up for the test; the passage of 150 bytes stands in two texts, twice in the second.
    rng = np.random.default_rng(7)
    passage, *others = (rng.integers(97, 123, n).astype(np.uint8).tobytes() for n in (150, 3000, 3000, 3000, 3000))
    texts = [others[0] + passage, others[1] + passage + others[2] + passage, others[3]]
    sizes, sort = [], suffixes.suffix_array
    monkeypatch.setattr(suffixes, "suffix_array", lambda data, depth: sizes.append(len(data)) or sort(data, depth))
    earlier, owner, place = suffixes.repeated_strings(texts)

    seen, expected = set(), []
    for k, text in enumerate(texts):
        for i in range(len(text) - suffixes.PASSAGE + 1):
            string = text[i:i + suffixes.PASSAGE]
            expected.append((string in seen, k, i))
            seen.add(string)
    assert list(zip(earlier.tolist(), owner.tolist(), place.tolist())) == expected
    assert sum(e for e, _, _ in expected) == 2 * 51
    assert sum(sizes) == 3 * len(passage)
