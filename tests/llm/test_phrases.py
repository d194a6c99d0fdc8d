import random
import re
from collections import Counter, defaultdict

from strata.llm import phrases

RANDOM = random.Random(6)


def brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for start in range(len(words)):
                for end in range(start + 1, min(start + 5, len(words)) + 1):
                    counts[lang][tuple(words[start:end])] += 1
    found = []
    for lang, occurs in counts.items():
        frequent = {phrase: a for phrase, a in occurs.items() if len(phrase) > 1 and a >= least}
        inside = {
            phrase[i:j]
            for phrase, a in frequent.items()
            for i in range(len(phrase))
            for j in range(i + 2, len(phrase) + 1)
            if j - i < len(phrase) and occurs[phrase[i:j]] <= a
        }
        scored = []
        for phrase in frequent.keys() - inside:
            a, n = occurs[phrase], total[lang]
            cuts = [(occurs[phrase[:k]], occurs[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 200)
    words = ["a", "A", "b", "Ä", "ä", "\x01", "x\x01", "🙂", "new", "york", "c", "d", "e", "f"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", ";", "\x0b"]
    rows = [(None, None), ("en", ""), ("en", "a " * 500), ("de", "only once")]
    for lang in ("en", "de", None, "und"):
        for _ in range(60):
            rows.append((lang, "".join(part for _ in range(40) for part in (RANDOM.choice(words), RANDOM.choice(marks)))))
    rows += rows[-5:] + [("en", "one fixed line of words: always the same")] * 9
    texts = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, words int").repartition(5)
    for least, top in ((8, 2000), (3, 20)):
        got = phrases.collocations(texts, least=least, top=top).collect()
        assert sorted(map(tuple, got)) == brute_force(rows, least, top)
    assert phrases.collocations(texts.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 3 * 10**17
    totals = spark.createDataFrame([("en", n)], "lang string, total long")
    frequent = spark.createDataFrame([("en", bytearray(b"new"), 2, n // 7), ("en", bytearray(b"york"), 4, n // 9 + 1)], "lang string, word binary, code long, n long")
    counted = spark.createDataFrame([([2], n // 7), ([4], n // 9 + 1), ([2, 4], n // 11)], "words array<long>, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda texts, least: (totals, frequent, counted))
    row = phrases.collocations(totals).first()
    assert row.phrase == "new york" and row.score == 1000 * (n // 11) * n // ((n // 7) * (n // 9 + 1))
