"""Single-document reference implementations of tokenization, chunking and checksums."""

import struct
import zlib

from tokenizers import Tokenizer


def load_reference_encoder(path, eos_id):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def pieces_of(token_ids, max_length):
    ends = range((len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length)
    for piece_index, end in enumerate(ends):
        start = max(end - max_length, 0)
        yield piece_index, start, end - start, token_ids[start:end]


def serialize_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids):
    return zlib.crc32(serialize_token_ids(token_ids))
