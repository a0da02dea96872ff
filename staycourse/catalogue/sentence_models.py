"""Sentence models, loaded once per worker, that encode a batch of texts as one matrix row each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycourse.operators.matrices import (
    weighted_segment_sum,
    to_matrix,
    normalise_rows,
)

SentenceModel = Callable[[Sequence[str]], np.ndarray]

WORD_PATTERN = "[A-Za-z]+|[0-9]+"


class TokenVectorModel:
    """Encodes a text as the L2-normalised sum of its token vectors.

    Out-of-vocabulary words are split into characters; characters without a vector are skipped.
    """

    def __init__(self, weights: pa.Table, width: int) -> None:
        self.tokens = weights["token"].combine_chunks()
        self.vectors = (
            to_matrix(weights["vector"]) if len(weights) else np.zeros((0, width))
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        delimited = pc.replace_substring_regex(
            pa.array(texts, pa.string()), WORD_PATTERN, r"\0 "
        )
        word_lists = pc.split_pattern_regex(pc.ascii_lower(delimited), "[^a-z0-9]")
        words = word_lists.flatten()
        spaced_chars = pc.replace_substring_regex(words, ".", r"\0 ")
        tokens = pc.split_pattern(
            pc.if_else(pc.is_in(words, self.tokens), words, spaced_chars), " "
        )
        text_indices = pc.list_parent_indices(word_lists).take(
            pc.list_parent_indices(tokens)
        )
        terms = pa.table(
            {"text": text_indices, "row": pc.index_in(tokens.flatten(), self.tokens)}
        )
        terms = terms.drop_null().sort_by([("text", "ascending"), ("row", "ascending")])
        rows = terms["row"].to_numpy()
        lengths = np.bincount(terms["text"], minlength=len(texts))
        return normalise_rows(
            weighted_segment_sum(self.vectors, rows, np.ones(len(rows)), lengths)
        )


def load_sentence_transformer(name_or_path: str, device: str = "cpu") -> SentenceModel:
    """Load a `sentence-transformers` model."""
    model = _import_optional("sentence_transformers").SentenceTransformer(
        name_or_path, device=device
    )
    return lambda texts: model.encode(list(texts), batch_size=len(texts))


def load_onnx_model(folder: str, device: str = "cpu") -> SentenceModel:
    """An exported `model.onnx` with its `tokenizer.json`; token states are pooled to length 1."""
    runtime = _import_optional("onnxruntime")
    options = runtime.SessionOptions()
    options.intra_op_num_threads = 1
    providers = [f"{device.upper()}ExecutionProvider"]
    session = runtime.InferenceSession(f"{folder}/model.onnx", options, providers)
    tokenizer = _import_optional("tokenizers").Tokenizer.from_file(
        f"{folder}/tokenizer.json"
    )
    tokenizer.no_truncation()
    tokenizer.enable_padding()

    def encode(texts: Sequence[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(list(texts))
        inputs = {
            "input_ids": np.array([encoding.ids for encoding in encodings]),
            "attention_mask": np.array(
                [encoding.attention_mask for encoding in encodings]
            ),
            "token_type_ids": np.array([encoding.type_ids for encoding in encodings]),
        }
        hidden_states, *_ = session.run(
            None, {i.name: inputs[i.name] for i in session.get_inputs()}
        )
        return normalise_rows(
            np.einsum("bt,btd->bd", inputs["attention_mask"], hidden_states)
        )

    return encode


MODEL_LOADERS = {
    "sentence_transformers": load_sentence_transformer,
    "onnx": load_onnx_model,
}


def _import_optional(package: str) -> ModuleType:
    try:
        return import_module(package)
    except ImportError as error:
        raise ImportError(
            f"install {package} on the executors to use this model"
        ) from error
