"""Tokenization, decoding and a Parquet store for token ids."""

from tarnhouse.llm.tokens.bpe import decode_ids, encode_documents
from tarnhouse.llm.tokens.encoder import tokenizer_file
from tarnhouse.llm.tokens.store import Layout, TokenStore

__all__ = ["Layout", "TokenStore", "decode_ids", "encode_documents", "tokenizer_file"]
