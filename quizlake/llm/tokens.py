"""Token ids of whole texts with a word-level BPE tokenizer file.

The tokenizer never joins characters across white space, so a text's ids are
the ids of its white-space-separated chunks in order. Chunks repeat a lot:
each worker keeps the ids of those it has seen. Of new ones only the words,
digits and runs of punctuation go through the BPE model; what normalisation
could change goes through the whole ``tokenizers`` pipeline.
"""

from __future__ import annotations

import os
import re
import struct

#: Chunks whose ids a worker keeps, and the longest of them; some 80 MB in all.
CACHED_CHUNKS = 500_000
CACHED_CHUNK_BYTES = 64
#: Lower-case Latin letters, digits and punctuation that Unicode normalisation leaves as they are.
PLAIN = re.compile(r"[!-~ß-öø-ÿ]+")
#: How the tokenizer splits a plain chunk before it merges letters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def default_tokenizer() -> str:
    """The word BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class ChunkEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_text = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.added = re.compile("|".join(re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.chunks: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        parts, chunks = text.split(), self.chunks
        new = set(parts).difference(chunks)
        if new:
            chunks.update(zip(new, map(self._new, new)))
        ids = b"".join(map(chunks.__getitem__, parts))
        for chunk in new:
            if len(chunk) > CACHED_CHUNK_BYTES:
                del chunks[chunk]
        if len(chunks) > CACHED_CHUNKS:  # those seen first are the frequent ones, so the latest go
            for _ in range(len(chunks) - CACHED_CHUNKS // 2):
                chunks.popitem()
        return ids

    def _new(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8")
        plain = text.lower()
        if not PLAIN.fullmatch(plain) or self.added.search(plain):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([self.chunks.get(piece.encode()) or self._piece(piece) for piece in PIECES.findall(plain)])

    def _piece(self, piece: str) -> bytes:
        return self._packed([t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.bytes_as_text))])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for one tokenizer file; its cache serves every later task."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
