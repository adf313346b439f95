import random
from collections import Counter

from annalist.llm.repeat_index import RepeatIndex


def test_repeats_match_counts_of_all_substrings():
    draw = random.Random(4)
    for _ in range(800):
        base = bytes(draw.choices(b"ab", k=60))
        strings = []
        for _ in range(draw.randrange(1, 8)):
            start = draw.randrange(50)
            part = bytearray(base[start : draw.randrange(start + 1, 61)])
            if draw.random() < 0.5:
                part[draw.randrange(len(part))] = draw.choice(b"ab\x00\xff")
            strings.append(bytes(part) * draw.choice([1, 1, 1, 3]))
        k = draw.choice([1, 2, 5, 9, 20])
        count = Counter(s[i : i + k] for s in strings for i in range(len(s) - k + 1))
        want = [i + k <= len(s) and count[s[i : i + k]] > 1 for s in strings for i in range(len(s))]
        assert RepeatIndex(strings).repeated(k).tolist() == want


def test_repetitive_text_has_few_runs():
    passage = bytes(random.Random(1).choices(b"abcdefgh ", k=400))
    assert len(RepeatIndex([passage + bytes([65 + i]) for i in range(20)]).heads) < 2_000
