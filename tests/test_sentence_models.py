"""Tests for the sentence embedding models loaded on workers, using synthetic weights."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from staycourse.catalogue.sentence_models import (
    TokenVectorModel,
    load_onnx_model,
    load_sentence_transformer,
)
from staycourse.plans import embeddings
from staycourse.settings import DEFAULTS
from tests import colleges


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, so no ONNX tooling is needed."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_lookup_model(embedding_table: np.ndarray) -> bytes:
    """Build an ONNX model that outputs each token's embedding table row as its hidden state."""
    float32, int64 = 1, 7
    node = message((1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather"))
    shape = [(1, size) for size in embedding_table.shape]
    weights = message(
        *shape,
        (2, float32),
        (8, b"table"),
        (9, embedding_table.astype("<f4").tobytes()),
    )
    input_info, output_info = (
        message((1, name), (2, message((1, message((1, elem_type))))))
        for name, elem_type in [(b"input_ids", int64), (b"states", float32)]
    )
    graph = message(
        (1, node), (2, b"lookup"), (5, weights), (11, input_info), (12, output_info)
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.fixture
def onnx_dir(tmp_path) -> str:
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    word_model = tokenizers.models.WordLevel({"?": 0, "AAA": 1, "days": 2}, "?")
    tokenizer = tokenizers.Tokenizer(word_model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model(np.eye(3)))
    return str(tmp_path)


def test_onnx_pooling_covers_full_text_and_excludes_padding(onnx_dir):
    vectors = load_onnx_model(onnx_dir)(["days", "AAA AAA AAA days days days days"])
    np.testing.assert_allclose(vectors, [[0, 0, 1], [0, 0.6, 0.8]])


def test_workers_load_configured_onnx_model(spark, onnx_dir, tmp_path):
    data_dir = colleges.write(tmp_path / "data", colleges.build_worked_example())
    overrides = {"encoder": "pretrained", "runtime": "onnx", "model_name": onnx_dir}
    settings = DEFAULTS.override(embedding=overrides)
    rows = sorted(
        embeddings.pretrained_text_vectors(spark, data_dir, settings=settings).collect()
    )
    token_counts = np.array([[13, 1, 1], [14, 0, 1]])
    expected = token_counts / np.linalg.norm(token_counts, axis=1, keepdims=True)
    np.testing.assert_allclose([row.text_vector for row in rows], expected)


def test_token_vectors_ignore_case_and_order_and_split_unknown_words_into_characters():
    weights = pa.table(
        {"token": ["ab", "a", "b"], "vector": [[0.0, 4.0], [1.0, 0.0], [-1.0, 0.0]]}
    )
    vectors = TokenVectorModel(weights, 2)(["AB aaa7", "aAa-ab", "ba", "é?", ""])
    assert vectors.tolist() == [[0.6, 0.8], [0.6, 0.8], [0, 0], [0, 0], [0, 0]]


def test_sentence_transformers_are_loaded_by_name_if_installed(monkeypatch):
    def fake_transformer(name, device):
        return SimpleNamespace(
            encode=lambda texts, batch_size: (name, device, texts, batch_size)
        )

    fake_module = SimpleNamespace(SentenceTransformer=fake_transformer)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    assert load_sentence_transformer("tiny", "cuda")(["a", "b"]) == (
        "tiny",
        "cuda",
        ["a", "b"],
        2,
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="install sentence_transformers"):
        load_sentence_transformer("tiny")
