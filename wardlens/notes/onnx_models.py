"""Adapters for using ONNX transformer models, each with a ``tokenizer.json``, in ``pretrained``.

Requires the optional ``onnxruntime`` and ``tokenizers`` packages. The model and tokenizer files
must be available on every executor, for example through ``spark-submit --files``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import onnxruntime
from tokenizers import Encoding, Tokenizer

from wardlens.notes.pretrained import Span, pad


class OnnxEncoder:
    """An encoder backed by an ONNX model whose first output is one vector per token."""

    def __init__(self, model_path: str, tokenizer_path: str):
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_path, options)
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encodings(self, text: str, max_tokens: int) -> list[Encoding]:
        """Tokenize the full text into windows of at most ``max_tokens``, including special tokens."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_tokens - self._tokenizer.num_special_tokens_to_add(False))
        processed = self._tokenizer.post_process(encoding)
        return [window for window in [processed, *processed.overflowing] if len(window)]

    def windows(self, text: str, max_tokens: int) -> list[Sequence[int]]:
        """Return the token IDs of each window from ``encodings``."""
        return [window.ids for window in self.encodings(text, max_tokens)]

    def token_vectors(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Run inference, passing only the standard transformer inputs that the model declares."""
        standard_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            node.name: standard_inputs[node.name] for node in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0]


class OnnxEntityTagger:
    """An ONNX token classifier for BIO ``tags`` such as ``O``, ``B-DRUG`` and ``I-DRUG``."""

    def __init__(
        self,
        model_path: str,
        tokenizer_path: str,
        tags: Sequence[str],
        max_tokens: int = 512,
    ):
        self._network = OnnxEncoder(model_path, tokenizer_path)
        self._tags, self._max_tokens = tags, max_tokens

    def find(self, texts: Sequence[str]) -> Iterator[list[Span]]:
        """Yield entity spans per text, merging each ``B`` token with its continuing ``I`` tokens."""
        for text in texts:
            spans, previous_label = [], None
            for start, end, tag in self._tagged_tokens(text):
                prefix, _, label = tag.partition("-")
                if prefix == "I" and label == previous_label:
                    spans[-1] = (spans[-1][0], end, label)
                elif label:
                    spans.append((start, end, label))
                previous_label = label or None
            yield spans

    def _tagged_tokens(self, text: str) -> Iterator[Span]:
        for window in self._network.encodings(text, self._max_tokens):
            tag_ids = self._network.token_vectors(*pad([window.ids]))[0].argmax(axis=1)
            for (start, end), tag_id in zip(window.offsets, tag_ids, strict=True):
                if start < end:
                    yield start, end, self._tags[tag_id]
