"""A stub ONNX model, encoded as raw protobuf, that reads each token's output from a lookup table."""

import numpy as np

FLOAT, INT64 = 1, 7


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )


def _message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            _varint(field_number << 3) + _varint(value)
            if isinstance(value, int)
            else _varint(field_number << 3 | 2) + _varint(len(value)) + value
        )
        for field_number, value in fields
    )


def _tensor_info(name: bytes, element_type: int) -> bytes:
    return _message((1, name), (2, _message((1, _message((1, element_type))))))


def build_lookup_model(outputs: np.ndarray) -> bytes:
    """Build a serialized model whose output for token ID i is row i of ``outputs``."""
    num_rows, num_columns = outputs.shape
    table = _message(
        (1, num_rows),
        (1, num_columns),
        (2, FLOAT),
        (8, b"table"),
        (9, outputs.astype("<f4").tobytes()),
    )
    node = _message((1, b"table"), (1, b"input_ids"), (2, b"output"), (4, b"Gather"))
    graph = _message(
        (1, node),
        (2, b"lookup"),
        (5, table),
        (11, _tensor_info(b"input_ids", INT64)),
        (11, _tensor_info(b"attention_mask", INT64)),
        (12, _tensor_info(b"output", FLOAT)),
    )
    return _message((1, 8), (7, graph), (8, _message((2, 13))))
