import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from strata.llm.byte_encoder import byte_encoder
from strata.llm.packing import best_fit, pack_documents, placed_pieces
from strata.llm.tokenizer_files import tokenizer_path

RANDOM = random.Random(3)
FILE = tokenizer_path("byte_bpe_50k.json")


def library_ids(text):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, 2]


def test_encoder_equals_the_library():
    alphabet = [" ", "  ", "\n", "\t", "a", "the", "é", "'s", "12", "<|endoftext|>", "🙂", ".", " ", "\x1c", "ñ", "\x00", "<|"]
    texts = ["".join(RANDOM.choices(alphabet, k=RANDOM.randrange(12))) for _ in range(3000)]
    want = [array("I", e.ids).tobytes() for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert [byte_encoder(FILE).encode(text) for text in texts] == want and byte_encoder(FILE).encode(None) == b""


def test_best_fit_takes_the_fullest_bin_with_room():
    assert best_fit([5, 6, 4, 3], 10) == [[1, 2], [0, 3]] and best_fit([], 10) == []
    for _ in range(50):
        sizes = RANDOM.choices(range(1, 21), k=60)
        bins = best_fit(sizes, 20)
        assert sorted(i for b in bins for i in b) == list(range(60)) and max(sum(sizes[i] for i in b) for b in bins) <= 20
        # Best-fit decreasing needs at most 11/9 of the least number of bins, and one more.
        assert len(bins) <= 11 / 9 * max(-(-sum(sizes) // 20), sum(s > 10 for s in sizes)) + 1


@pytest.mark.parametrize("tokens_at_once", [40, 1 << 20])
def test_pieces_hold_every_token_once(spark, tmp_path, tokens_at_once):
    texts = [None, "", "a", "x y " * 40, "🙂" * 30, "one two three four"] + ["word " * RANDOM.randrange(1, 30) for _ in range(60)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, piece int").repartition(4)
    sequences = pack_documents(documents, str(tmp_path / "packed"), FILE, capacity=16, tokens_at_once=tokens_at_once)
    pieces = placed_pieces(sequences).collect()
    want = []
    for key, text in rows:
        ids = library_ids(text)
        starts = [0, *range(len(ids) % 16 or 16, len(ids), 16)]
        for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            want.append((key, number, start, end - start, zlib.crc32(array("I", ids[start:end]).tobytes())))
    assert sorted(map(str, want)) == sorted(str(tuple(p)[:5]) for p in pieces)
    by_sequence = {}
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == by_sequence.get(piece.sequence_id, 0)
        by_sequence[piece.sequence_id] = piece.offset + piece.length
    assert max(by_sequence.values()) <= 16 and len(by_sequence) <= 1.1 * sum(w[3] for w in want) / 16 + 1


def test_no_documents_give_no_sequences(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(documents, str(tmp_path / "packed"), FILE).count() == 0
