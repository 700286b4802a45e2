"""Token ids of many texts at once, for byte-level BPE tokenizer files.

Only the pieces (a word with its leading space, a run of digits, ...) that a worker
has not met before are merged into tokens. Splitting texts into pieces and looking up
known ones are numpy passes, several times faster than encoding every text, with the
same ids.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np

from quarry.llm import rolling

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that the split pattern cuts off after an apostrophe.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
KEPT_PIECES = 1_500_000

_classes = None


def _character_classes() -> np.ndarray:
    global _classes
    if _classes is None:
        kinds = {"L": LETTER, "N": NUMBER}
        _classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        _classes[WHITE_SPACE] = SPACE
    return _classes


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    table = _character_classes()
    out = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        extra = 1 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x3F >> extra)
        for k in (1, 2, 3):
            more = extra >= k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        kind = table[code]
        out[lead] = kind
        for k in (1, 2, 3):
            out[lead[extra >= k] + k] = kind[extra >= k]
    return out


def piece_encoder(path: str):
    """A function from a list of pieces to their ids.

    Where the file's merges are listed in the order of the ids they make, the ids are
    ranks, and tiktoken merges a piece at a fifth of the cost; otherwise the tokenizers
    library does."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [vocabulary[a + b] for a, b in pairs]
    if made == sorted(made):
        # Byte-level files spell each byte as one printable character.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spelt = {chr(b): b for b in plain}
        spelt |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(0x100) if b not in plain)}
        merged = {a + b for a, b in pairs}
        ranks = {bytes(spelt[c] for c in token): rank for token, rank in vocabulary.items()
                 if token in merged or len(token) == 1}
        whole = Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [whole.encode_ordinary(text) for text in texts]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def split(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts start: an optional space and a run of letters, of
    numbers or of other characters; a run of white space up to its last character."""
    n = len(data)
    kind = _byte_classes(data)
    start = np.zeros(n + 1, bool)
    start[offsets] = True
    text_start = start.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last character of white space before other text stands alone, or leads the next run if it is a space.
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:n]) if n > 1 else np.zeros(0, int)
    head = before.copy()
    for _ in range(3):
        head -= (data[head] & 0xC0) == 0x80
    start[head] = True
    joins = before[data[before] == 0x20]
    start[joins + 1] = False
    quotes = np.flatnonzero((data == 0x27) & start[:n])
    quotes = quotes[(quotes + 1 < n)]
    for at in quotes[(kind[np.minimum(quotes + 1, n - 1)] == LETTER) & ~text_start[quotes + 1]]:
        rest = data[at + 1:at + 3].tobytes()
        for ending in ENDINGS:
            if rest.startswith(ending) and not text_start[at + 2:at + 1 + len(ending)].any():
                start[at + 1] = False
                after = at + 1 + len(ending)
                start[after] = True
                break
    return np.flatnonzero(start[:n])


class Encoder:
    """Ids of whole batches of texts, by one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encode_pieces = piece_encoder(path)
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.markers = [t["content"].encode() for t in json.load(file).get("added_tokens", [])]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new pieces; hashes are sorted and unknown."""
        new = self.encode_pieces(texts)
        length = np.fromiter(map(len, new), np.int64, len(new))
        place = len(self.ids) + np.concatenate([[0], np.cumsum(length)[:-1]])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in new for i in ids), np.uint32, length.sum())])
        at = np.searchsorted(self.known, hashes)
        self.place, self.length = np.insert(self.place, at, place), np.insert(self.length, at, length)
        self.known = np.insert(self.known, at, hashes)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, and where each text's ids begin. A marker that the tokenizer
        knows as one token, such as one for the end of a text, is that token."""
        ids, first = self._encode(data, offsets)
        raw = data.tobytes()
        if not any(marker in raw for marker in self.markers):
            return ids, first
        parts = [ids[a:b] for a, b in zip(first, first[1:])]
        for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
            if any(marker in raw[a:b] for marker in self.markers):
                parts[k] = np.array(self.tokenizer.encode(raw[a:b].decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with markers as ordinary text."""
        starts = split(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, one, inverse = np.unique(rolling.span_hashes(rolling.prefix_sums(data), starts, ends),
                                         return_index=True, return_inverse=True)
        if len(self.known) > KEPT_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[one[new]], ends[one[new]])])
            at = np.searchsorted(self.known, hashes)
        length = self.length[at][inverse]
        begin = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.place[at][inverse] - begin[:-1], length) + np.arange(begin[-1])]
        return ids, begin[np.searchsorted(starts, offsets)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; kept between tasks with the pieces it knows."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
