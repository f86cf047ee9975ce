"""Avro binary encoding of the flat record ``{seq: long, name: union[null, string]}``.

Values are the record's fields in schema order, without a container header, as a topic carrying
Avro messages holds them: ``long`` is a zig-zag varint; a union is the branch index as a zig-zag
varint followed by the branch value; ``string`` is its UTF-8 length as a zig-zag varint and the
bytes.  The functions run as Arrow-batched UDFs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    z = 0
    while True:
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    return (z >> 1) ^ -(z & 1), pos


def encode_record(seq: int, name: str | None) -> bytes:
    if name is None:
        return _varint(seq) + _varint(0)
    data = name.encode("utf-8")
    return _varint(seq) + _varint(1) + _varint(len(data)) + data


def decode_record(value: bytes) -> tuple[int, str | None]:
    seq, pos = _read_varint(value, 0)
    branch, pos = _read_varint(value, pos)
    if branch == 0:
        return seq, None
    length, pos = _read_varint(value, pos)
    return seq, value[pos : pos + length].decode("utf-8")


@pandas_udf(T.BinaryType())
def to_avro_seq_name(seq: pd.Series, name: pd.Series) -> pd.Series:
    names = name.astype(object).where(name.notna(), None)
    return pd.Series([encode_record(int(s), n) for s, n in zip(seq, names)])


@pandas_udf(T.StructType([T.StructField("seq", T.LongType()), T.StructField("name", T.StringType())]))
def from_avro_seq_name(value: pd.Series) -> pd.DataFrame:
    decoded = [decode_record(bytes(v)) for v in value]
    return pd.DataFrame({"seq": [d[0] for d in decoded], "name": [d[1] for d in decoded]})
