"""A tiny ONNX network written directly in protobuf wire format, for tests.

The graph averages each channel of a (N, 3, 224, 224) input, giving three
scores; the strongest channel wins.
"""


def _varint(value: int) -> bytes:
    out = bytearray()
    while True:
        byte = value & 0x7F
        value >>= 7
        if value:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _field(number: int, wire: int, payload: bytes) -> bytes:
    return _varint((number << 3) | wire) + payload


def _int(number: int, value: int) -> bytes:
    return _field(number, 0, _varint(value))


def _bytes(number: int, value: bytes) -> bytes:
    return _field(number, 2, _varint(len(value)) + value)


def _text(number: int, value: str) -> bytes:
    return _bytes(number, value.encode())


def _tensor_type(dims) -> bytes:
    shape = b"".join(_bytes(1, _text(2, d) if isinstance(d, str) else _int(1, d)) for d in dims)
    return _bytes(1, _int(1, 1) + _bytes(2, shape))  # elem_type FLOAT, shape


def _value_info(name: str, dims) -> bytes:
    return _text(1, name) + _bytes(2, _tensor_type(dims))


def channel_mean_model() -> bytes:
    axes = _text(1, "axes") + _int(20, 7) + b"".join(_int(8, a) for a in (2, 3))
    keepdims = _text(1, "keepdims") + _int(20, 2) + _int(3, 0)
    node = _text(1, "x") + _text(2, "scores") + _text(4, "ReduceMean") + _bytes(5, axes) + _bytes(5, keepdims)
    graph = (
        _bytes(1, node)
        + _text(2, "channel_mean")
        + _bytes(11, _value_info("x", ["n", 3, 224, 224]))
        + _bytes(12, _value_info("scores", ["n", 3]))
    )
    return _int(1, 7) + _bytes(7, graph) + _bytes(8, _text(1, "") + _int(2, 13))
