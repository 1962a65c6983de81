"""Avro binary records without the spark-avro package.

* Schemas are parsed and validated on the driver (they come from a small
  registry table, never from the data).
* Encoding is a Spark column expression generated from the schema: zig-zag
  variable-length integers are assembled from shifts and masks, strings are
  prefixed with their UTF-8 byte length, unions write their branch index
  first.  The whole record stays inside whole-stage codegen.
* Decoding needs a sequential walk over each body, so it runs in
  ``mapInArrow``: Arrow batches of bodies go to a small Python reader per
  task, and typed columns come back.  Filter before decoding; Catalyst
  cannot see through the Python step.

* ``record_encoder`` writes records that were decoded in a task back to bytes.

Decoding and ``record_encoder`` take every Avro type, with unions of null and
one other type.  The column expressions encode flat records without floating numbers.
"""

from __future__ import annotations

import json
import re
import struct
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
NAME_RE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
FULLNAME_RE = re.compile(r"^([A-Za-z_][A-Za-z0-9_]*)(\.[A-Za-z_][A-Za-z0-9_]*)*$")

# Reasons a body fails to decode, in the order they are checked.
MALFORMED = "malformed_body"
TRAILING = "trailing_bytes"


class AvroSchemaError(ValueError):
    pass


# ---------------------------------------------------------------- schemas

def parse_schema(text: str) -> Any:
    """Parse and validate an Avro schema given as JSON text."""
    try:
        raw = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise AvroSchemaError(f"schema is not JSON: {exc}") from exc
    return _validate(raw, names={}, namespace=None)


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _validate(t: Any, names: dict, namespace: str | None) -> Any:
    if isinstance(t, str):
        if t in PRIMITIVES:
            return t
        full = _fullname(t, namespace)
        if full in names:
            return names[full]
        if t in names:
            return names[t]
        raise AvroSchemaError(f"unknown type {t!r}")
    if isinstance(t, list):
        branches = [_validate(b, names, namespace) for b in t]
        seen = set()
        for b in branches:
            if isinstance(b, list):
                raise AvroSchemaError("union inside union")
            key = b["name"] if isinstance(b, dict) and "name" in b else type_name(b)
            if key in seen:
                raise AvroSchemaError(f"duplicate branch {key!r} in union")
            seen.add(key)
        return branches
    if not isinstance(t, dict) or "type" not in t:
        raise AvroSchemaError(f"bad schema node {t!r}")
    kind = t["type"]
    if kind in PRIMITIVES:
        return kind
    if kind in ("record", "error", "enum", "fixed"):
        name = t.get("name")
        if not isinstance(name, str) or not FULLNAME_RE.match(name):
            raise AvroSchemaError(f"bad or missing name in {kind}")
        ns = t.get("namespace", namespace)
        full = _fullname(name, ns)
        if kind == "enum":
            symbols = t.get("symbols")
            if (not isinstance(symbols, list) or len(set(symbols)) != len(symbols)
                    or not all(isinstance(s, str) and NAME_RE.match(s) for s in symbols)):
                raise AvroSchemaError("bad enum symbols")
            node = {"type": "enum", "name": full, "symbols": symbols}
            if "default" in t and t["default"] not in symbols:
                raise AvroSchemaError("enum default is not a symbol")
            names[full] = node
            return node
        if kind == "fixed":
            size = t.get("size")
            if not isinstance(size, int) or isinstance(size, bool) or size < 0:
                raise AvroSchemaError("bad fixed size")
            node = {"type": "fixed", "name": full, "size": size}
            names[full] = node
            return node
        fields = t.get("fields")
        if not isinstance(fields, list):
            raise AvroSchemaError("record without fields")
        node = {"type": "record", "name": full, "fields": []}
        names[full] = node
        seen = set()
        for f in fields:
            if not isinstance(f, dict) or not isinstance(f.get("name"), str) \
                    or not NAME_RE.match(f["name"]) or "type" not in f:
                raise AvroSchemaError("bad field")
            if f["name"] in seen:
                raise AvroSchemaError(f"duplicate field {f['name']!r}")
            seen.add(f["name"])
            ftype = _validate(f["type"], names, ns)
            field = {"name": f["name"], "type": ftype}
            if "default" in f:
                if not _default_ok(ftype, f["default"]):
                    raise AvroSchemaError(f"invalid default for field {f['name']!r}")
                field["default"] = f["default"]
            node["fields"].append(field)
        return node
    if kind == "array":
        return {"type": "array", "items": _validate(t.get("items"), names, namespace)}
    if kind == "map":
        return {"type": "map", "values": _validate(t.get("values"), names, namespace)}
    if isinstance(kind, (dict, list)):
        return _validate(kind, names, namespace)
    full = _fullname(kind, namespace) if isinstance(kind, str) else None
    if full in names:
        return names[full]
    raise AvroSchemaError(f"unknown type {kind!r}")


def _default_ok(t: Any, v: Any) -> bool:
    if isinstance(t, list):
        return bool(t) and _default_ok(t[0], v)
    if t == "null":
        return v is None
    if t == "boolean":
        return isinstance(v, bool)
    if t in ("int", "long"):
        return isinstance(v, int) and not isinstance(v, bool)
    if t in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if t in ("string", "bytes"):
        return isinstance(v, str)
    if isinstance(t, dict):
        if t["type"] == "enum":
            return v in t["symbols"]
        if t["type"] == "fixed":
            return isinstance(v, str)
        if t["type"] == "record":
            return isinstance(v, dict)
        if t["type"] == "array":
            return isinstance(v, list)
        if t["type"] == "map":
            return isinstance(v, dict)
    return False


def type_name(t: Any) -> str:
    if isinstance(t, str):
        return t
    if isinstance(t, list):
        return "union"
    return t["type"]


def record_fields(schema: Any) -> list[dict]:
    """Top-level fields of a record schema; other schemas have none."""
    if isinstance(schema, dict) and schema.get("type") == "record":
        return schema["fields"]
    return []


def canonical_type(t: Any) -> Any:
    """A comparable form of a parsed type (spacing and key order do not matter)."""
    if isinstance(t, str):
        return t
    if isinstance(t, list):
        return ["union", [canonical_type(b) for b in t]]
    kind = t["type"]
    if kind == "record":
        return ["record", t["name"], [[f["name"], canonical_type(f["type"])] for f in t["fields"]]]
    if kind == "enum":
        return ["enum", t["name"], list(t["symbols"])]
    if kind == "fixed":
        return ["fixed", t["name"], t["size"]]
    if kind == "array":
        return ["array", canonical_type(t["items"])]
    if kind == "map":
        return ["map", canonical_type(t["values"])]
    return kind


def non_null_branch(t: Any) -> tuple[Any, bool]:
    """(value type, nullable) of a field type; unions must hold null and one other type."""
    if isinstance(t, list):
        others = [b for b in t if b != "null"]
        if not others:
            return "null", True
        if len(others) != 1:
            raise AvroSchemaError("only unions of null and one type are supported")
        return others[0], len(others) < len(t)
    return t, t == "null"


def spark_type(t: Any) -> tuple[T.DataType, bool]:
    """Spark type and nullability for an Avro field type."""
    base, nullable = non_null_branch(t)
    mapping = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
               "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
               "string": T.StringType(), "null": T.NullType()}
    if isinstance(base, str):
        return mapping[base], nullable or base == "null"
    if base["type"] == "enum":
        return T.StringType(), nullable
    if base["type"] == "fixed":
        return T.BinaryType(), nullable
    if base["type"] == "array":
        return T.ArrayType(*spark_type(base["items"])), nullable
    if base["type"] == "map":
        return T.MapType(T.StringType(), *spark_type(base["values"])), nullable
    return T.StructType([T.StructField(f["name"], *spark_type(f["type"])) for f in base["fields"]]), nullable


# ---------------------------------------------------------------- encoding

def _varint_hex(z: Column, max_bytes: int) -> Column:
    """Hex digits of the unsigned LEB128 form of a non-negative bigint ``z``."""
    parts = []
    for k in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * k) if k else z
        group = rest.bitwiseAND(F.lit(0x7F))
        more = F.shiftrightunsigned(z, 7 * (k + 1)) != 0
        byte = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        piece = F.lpad(F.hex(byte), 2, "0")
        parts.append(piece if k == 0 else F.when(rest != 0, piece).otherwise(F.lit("")))
    return F.concat(*parts)


def zigzag(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def encode_long(n: Column, max_bytes: int = 10) -> Column:
    return F.unhex(_varint_hex(zigzag(n), max_bytes))


def _encode_index(i: int) -> Column:
    # Branch indexes and small lengths below 64 zig-zag to one byte.
    return F.unhex(F.lit(f"{(i << 1) & 0xFF:02X}")) if i < 64 else encode_long(F.lit(i))


def _let(value: Column, fn) -> Column:
    """``fn`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), fn), F.lit(0))


def encode_real(x: Column, width: int) -> Column:
    """The IEEE 754 bytes, lowest first, of a float (``width`` 4) or double (8)."""
    fraction, bias = (23, 127) if width == 4 else (52, 1023)
    top, unit = 8 * width - 1, 2 ** fraction
    x = x.cast("double")
    size = F.abs(x)

    def scaled(e: Column) -> Column:
        return size * F.pow(F.lit(2.0), -e)

    def exponent(guess: Column) -> Column:  # the logarithm may be off by one next to a power of two
        return guess + F.when(scaled(guess) >= 2, 1).when((scaled(guess) < 1) & (guess > 1 - bias), -1).otherwise(0)

    guess = F.floor(F.log2(F.greatest(size, F.lit(2.0 ** (1 - bias)))))
    finite = _let(guess, lambda g: _let(exponent(g), lambda e: (e + (bias - 1)) * F.lit(unit) + (scaled(e) * unit).cast("bigint")))
    largest = (2 * bias + 1) * unit
    bits = F.when(F.isnan(x), F.lit(largest + unit // 2)).when(size == float("inf"), F.lit(largest)).otherwise(finite)
    negative = ~F.isnan(x) & x.cast("string").startswith("-")  # tells -0.0 from 0.0
    digits = F.lpad(F.hex(F.when(negative, bits.bitwiseOR(F.lit(-2 ** 63 if top == 63 else 2 ** top))).otherwise(bits)), 2 * width, "0")
    return _let(digits, lambda d: F.unhex(F.concat(*[F.substring(d, 2 * k + 1, 2) for k in reversed(range(width))])))


def _encode_block(items: Column, encode) -> Column:
    """An Avro array or map: one block of the encoded ``items`` and the end mark; null if an item can't be encoded."""
    def block(parts: Column) -> Column:
        filled = F.concat(encode_long(F.size(parts), 5), F.unhex(F.array_join(parts, "")), F.unhex(F.lit("00")))
        return F.when(F.size(parts) == 0, F.unhex(F.lit("00"))).when(F.forall(parts, lambda p: p.isNotNull()), filled)

    return F.when(items.isNotNull(), _let(F.transform(items, lambda item: F.hex(encode(item))), block))


def encode_value(t: Any, c: Column) -> Column:
    """Avro binary of a value ``c`` of (non-union) type ``t``; null if it is null or holds a null that ``t`` doesn't allow."""
    kind = type_name(t)
    if kind == "null":
        return F.lit(b"").cast("binary")
    if kind == "boolean":
        return F.when(c, F.unhex(F.lit("01"))).when(~c, F.unhex(F.lit("00")))
    if kind == "int":
        return encode_long(c.cast("int"), 5)
    if kind == "long":
        return encode_long(c, 10)
    if kind in ("string", "bytes"):
        b = c.cast("binary")
        return F.concat(encode_long(F.octet_length(b), 5), b)
    if kind == "enum":
        idx = F.lit(None).cast("int")
        for i, s in reversed(list(enumerate(t["symbols"]))):
            idx = F.when(c == F.lit(s), F.lit(i)).otherwise(idx)
        return encode_long(idx, 5)
    if kind == "fixed":
        return c.cast("binary")
    if kind in ("float", "double"):
        return encode_real(c, 4 if kind == "float" else 8)
    if kind == "array":
        return _encode_block(c, lambda item: encode_field(t["items"], item))
    if kind == "map":
        return _encode_block(F.map_entries(c), lambda entry: F.concat(
            encode_value("string", entry["key"]), encode_field(t["values"], entry["value"])))
    parts = [encode_field(f["type"], c.getField(f["name"])) for f in t["fields"]]
    return F.when(c.isNotNull(), F.concat(F.lit(b"").cast("binary"), *parts))


def encode_field(t: Any, c: Column) -> Column:
    if isinstance(t, list):
        null_idx = t.index("null") if "null" in t else None
        base, _ = non_null_branch(t)
        val_idx = t.index(base)
        enc = F.concat(_encode_index(val_idx), encode_value(base, c))
        if null_idx is None:
            return enc
        return F.when(c.isNull(), _encode_index(null_idx)).otherwise(enc)
    return encode_value(t, c)


def _literal_default(t: Any, v: Any) -> Column:
    base = t[0] if isinstance(t, list) else t
    if v is None or base == "null":
        return F.lit(None)
    if type_name(base) in ("int", "long"):
        return F.lit(int(v))
    if type_name(base) == "boolean":
        return F.lit(bool(v))
    if type_name(base) in ("bytes", "fixed"):
        return F.lit(v.encode("latin-1")).cast("binary")
    return F.lit(v)


def encode_record(schema: Any, columns: dict[str, Column]) -> tuple[Column, Column]:
    """(body, error) columns for a record under ``schema``.

    Fields are taken from ``columns`` by name; a field without a column is
    written with its default.  A null in a field that does not allow null gives
    body null and error 'null_in_required_field'; so does one within a list, map or nested record,
    and a symbol that its enum lacks, with error 'value_outside_schema'.
    """
    fields = record_fields(schema)
    if not fields and not (isinstance(schema, dict) and schema.get("type") == "record"):
        raise AvroSchemaError("encoding needs a record schema")
    parts, required = [], []
    for f in fields:
        t = f["type"]
        nullable = non_null_branch(t)[1]
        if f["name"] in columns:
            c = columns[f["name"]]
        elif "default" in f and f["default"] is None and nullable:
            parts.append(_encode_index(t.index("null")) if isinstance(t, list) else
                         F.lit(b"").cast("binary"))
            continue
        elif "default" in f:
            c = _literal_default(t, f["default"])
        else:
            raise AvroSchemaError(f"no column and no default for field {f['name']!r}")
        if not nullable:
            required.append(c)
        parts.append(encode_field(t, c))
    bad = F.lit(False)
    for c in required:
        bad = bad | c.isNull()
    whole = F.concat(*parts) if parts else F.lit(b"").cast("binary")
    error = F.when(bad, F.lit("null_in_required_field")).when(whole.isNull(), F.lit("value_outside_schema"))
    body = F.when(~bad, whole)
    return body, error


# ---------------------------------------------------------------- decoding

class _Malformed(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    n = len(buf)
    while True:
        if pos >= n or shift > 63:
            raise _Malformed()
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    if result >> 64:
        raise _Malformed()
    return (result >> 1) ^ -(result & 1), pos


def _reader(t: Any):
    """A function (buf, pos) -> (value, pos) for an Avro type."""
    kind = type_name(t)
    if kind == "null":
        return lambda buf, pos: (None, pos)
    if kind == "boolean":
        def read_bool(buf, pos):
            if pos >= len(buf) or buf[pos] > 1:
                raise _Malformed()
            return buf[pos] == 1, pos + 1
        return read_bool
    if kind == "int":
        def read_int(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -(1 << 31) <= v < (1 << 31):
                raise _Malformed()
            return v, pos
        return read_int
    if kind == "long":
        return _read_long
    if kind in ("float", "double"):
        size, code = (4, "<f") if kind == "float" else (8, "<d")

        def read_real(buf, pos):
            if pos + size > len(buf):
                raise _Malformed()
            return struct.unpack_from(code, buf, pos)[0], pos + size
        return read_real
    if kind in ("bytes", "string"):
        as_text = kind == "string"

        def read_bytes(buf, pos):
            n, pos = _read_long(buf, pos)
            if n < 0 or pos + n > len(buf):
                raise _Malformed()
            raw = bytes(buf[pos:pos + n])
            if as_text:
                try:
                    raw = raw.decode("utf-8")
                except UnicodeDecodeError:
                    raise _Malformed() from None
            return raw, pos + n
        return read_bytes
    if kind == "enum":
        symbols = t["symbols"]

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(symbols):
                raise _Malformed()
            return symbols[i], pos
        return read_enum
    if kind == "fixed":
        size = t["size"]

        def read_fixed(buf, pos):
            if pos + size > len(buf):
                raise _Malformed()
            return bytes(buf[pos:pos + size]), pos + size
        return read_fixed
    if kind == "union":
        branches = [_reader(b) for b in t]

        def read_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(branches):
                raise _Malformed()
            return branches[i](buf, pos)
        return read_union
    if kind == "record":
        fields = [(f["name"], _reader(f["type"])) for f in t["fields"]]

        def read_record(buf, pos):
            out = {}
            for name, read in fields:
                out[name], pos = read(buf, pos)
            return out, pos
        return read_record
    if kind == "array":
        return _read_blocks(_reader(t["items"]), list)
    read_key, read_entry = _reader("string"), _reader(t["values"])

    def read_pair(buf, pos):
        key, pos = read_key(buf, pos)
        value, pos = read_entry(buf, pos)
        return (key, value), pos
    return _read_blocks(read_pair, lambda pairs: list(dict(pairs).items()))


def _read_blocks(read_item, collect):
    """Reader of an array, or of a map as key and value pairs: blocks of items, a negative count being followed by the block's size."""
    def read(buf, pos):
        items = []
        while True:
            n, pos = _read_long(buf, pos)
            if n < 0:
                n = -n
                size, pos = _read_long(buf, pos)
                if size < 0:
                    raise _Malformed()
            if not n:
                return collect(items), pos
            if n > len(buf):  # an item takes a byte at least
                raise _Malformed()
            for _ in range(n):
                item, pos = read_item(buf, pos)
                items.append(item)
    return read


#: Reasons why a complete record doesn't fit the schema that is wanted.
MISSING_FIELD, NULL_IN_REQUIRED, OTHER_TYPE = "missing_field", "null_in_required_field", "other_field_type"
_WIDER = {"int": {"bigint", "float", "double"}, "bigint": {"float", "double"}, "float": {"double"}}


def default_value(t: Any, v: Any) -> Any:
    """The value that a schema's JSON default stands for; a union's default is of its first branch."""
    base = t[0] if isinstance(t, list) else t
    kind = type_name(base)
    if kind in ("bytes", "fixed"):
        return v.encode("latin-1")
    if kind == "array":
        return [default_value(base["items"], x) for x in v]
    if kind == "map":
        return [(k, default_value(base["values"], x)) for k, x in v.items()]
    if kind == "record":
        return {f["name"]: default_value(f["type"], v.get(f["name"], f.get("default"))) for f in base["fields"]}
    return v


def fitted_decoder(schema: Any, wanted: Any):
    """A function body -> (values of the record ``wanted``, error) for bodies written under ``schema``.

    Fields go by name.  One that ``schema`` lacks takes its default, and one that ``wanted``
    lacks is dropped.  Numbers may become wider; other changes of type are an error.
    """
    names = [f["name"] for f in record_fields(wanted)]
    own = {f["name"]: spark_type(f["type"])[0].simpleString() for f in record_fields(schema)}
    decode = record_decoder(schema, names)
    required, defaults, problem = [], {}, None
    for i, f in enumerate(record_fields(wanted)):
        dt, nullable = spark_type(f["type"])
        if not nullable:
            required.append(i)
        if f["name"] in own:
            if dt.simpleString() not in {own[f["name"]], *_WIDER.get(own[f["name"]], ())}:
                problem = problem or OTHER_TYPE
        elif "default" in f:
            defaults[i] = default_value(f["type"], f["default"])
        else:
            problem = problem or MISSING_FIELD

    def run(buf: bytes):
        values, error = decode(buf)
        error = error or problem
        if not error:
            for i, v in defaults.items():
                values[i] = v
            if any(values[i] is None for i in required):
                error = NULL_IN_REQUIRED
        return ([None] * len(names), error) if error else (values, None)
    return run


def _write_long(n: int, out: bytearray) -> None:
    z = (n << 1) ^ (n >> 63)
    while z > 0x7F:
        out.append(z & 0x7F | 0x80)
        z >>= 7
    out.append(z)


def _writer(t: Any):
    """A function (value, out) that appends the value's Avro binary to ``out``."""
    kind = type_name(t)
    if kind == "null":
        return lambda v, out: None
    if kind == "boolean":
        return lambda v, out: out.append(bool(v))
    if kind in ("int", "long"):
        return _write_long
    if kind in ("float", "double"):
        pack = struct.Struct("<f" if kind == "float" else "<d").pack
        return lambda v, out: out.extend(pack(v))
    if kind == "fixed":
        return lambda v, out: out.extend(v)
    if kind == "enum":
        places = {s: i for i, s in enumerate(t["symbols"])}
        return lambda v, out: _write_long(places[v], out)
    if kind in ("bytes", "string"):
        def write_bytes(v, out):
            raw = v.encode() if isinstance(v, str) else v
            _write_long(len(raw), out)
            out.extend(raw)
        return write_bytes
    if kind == "union":
        base = non_null_branch(t)[0]
        place, write_base = t.index(base), _writer(base)

        def write_union(v, out):
            if v is None:
                _write_long(t.index("null"), out)
            else:
                _write_long(place, out)
                write_base(v, out)
        return write_union
    if kind == "record":
        fields = [(f["name"], _writer(f["type"])) for f in t["fields"]]

        def write_record(v, out):
            for name, write in fields:
                write(v[name], out)
        return write_record
    write_key, write_item = _writer("string"), _writer(t["items"] if kind == "array" else t["values"])

    def write_items(v, out):
        if v:
            _write_long(len(v), out)
        for item in v:
            if kind == "map":
                key, item = item
                write_key(key, out)
            write_item(item, out)
        out.append(0)
    return write_items


def record_encoder(schema: Any):
    """A function (values in field order) -> body; lists and maps are written as one block."""
    writers = [_writer(f["type"]) for f in record_fields(schema)]

    def encode(values: list) -> bytes:
        out = bytearray()
        for write, value in zip(writers, values):
            write(value, out)
        return bytes(out)
    return encode


def record_decoder(schema: Any, out_fields: list[str]):
    """A function body -> (values in ``out_fields`` order, error)."""
    if isinstance(schema, dict) and schema.get("type") == "record":
        readers = [(_reader(f["type"]), out_fields.index(f["name"]) if f["name"] in out_fields else -1)
                   for f in record_fields(schema)]
    else:
        # A schema that is not a record still describes one value per body;
        # it is read for validity and gives no fields.
        readers = [(_reader(schema), -1)]
    width = len(out_fields)

    def decode(buf: bytes):
        values = [None] * width
        pos = 0
        try:
            for read, slot in readers:
                v, pos = read(buf, pos)
                if slot >= 0:
                    values[slot] = v
        except _Malformed:
            return [None] * width, MALFORMED
        if pos != len(buf):
            return [None] * width, TRAILING
        return values, None
    return decode
