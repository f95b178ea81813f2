"""What is still whole in a feed payload that was cut off in transit."""

import codecs
import json
import re

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))'
_SCALAR = re.compile(rf'"{_CHARACTER}*+"|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null', re.ASCII)
_SPACE = re.compile(r"[ \t\n\r]*")
#: A scalar that more text could go on with: an open string, any number, the start of a literal.
_OPEN_SCALAR = re.compile(
    rf'"{_CHARACTER}*+(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?|-?(?:(?:0|[1-9]\d*)(?:\.\d*|(?:\.\d+)?[eE][+-]?\d*)?)?'
    r"|t(?:r(?:ue?)?)?|f(?:a(?:l(?:se?)?)?)?|n(?:u(?:ll?)?)?", re.ASCII
)


def whole_flights(payload: bytes) -> tuple[bytes, list[int]] | None:
    """An envelope of the poll time and flight objects that are complete in ``payload``, and the
    objects' positions in its list of flights; None unless the payload is the start of a JSON object."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        text = decoder.decode(payload)
    except UnicodeDecodeError:
        return None
    if decoder.getstate()[0]:
        text += "\ufffd"  # stands for the character that the cut went through; only a string may hold it
    closers, keys, starts = [], [], []  # of every open object and array
    wanted = "value"  # or "key", "colon" or "comma"; an opened object or array may also close at once
    opened = False
    polled, elements, n_elements = None, [], 0
    at = _SPACE.match(text).end()
    if not text.startswith("{", at):
        return None
    while at < len(text):
        char, ended = text[at], None
        if closers and char == closers[-1] and (wanted == "comma" or opened):
            closers.pop()
            keys.pop()
            ended, at = starts.pop(), at + 1
            if not closers:
                return None  # a whole object, with or without more after it
        elif wanted == "comma":
            if char != ",":
                return None
            wanted, at = "key" if closers[-1] == "}" else "value", at + 1
        elif wanted == "colon":
            if char != ":":
                return None
            wanted, at = "value", at + 1
        elif wanted == "value" and char in "{[":
            closers.append("}" if char == "{" else "]")
            keys.append(None)
            starts.append(at)
            wanted, opened, at = "key" if char == "{" else "value", True, _SPACE.match(text, at + 1).end()
            if len(closers) == 2 and keys[0] == "flights":
                elements, n_elements = [], 0
            continue
        else:
            if wanted == "key" and char != '"':
                return None
            if _OPEN_SCALAR.fullmatch(text, at):
                break
            scalar = _SCALAR.match(text, at)
            if not scalar:
                return None
            if wanted == "key":
                keys[-1], wanted, at = json.loads(scalar[0]), "colon", scalar.end()
            else:
                ended, at = at, scalar.end()
        opened = False
        if ended is not None:
            wanted = "comma"
            if len(closers) == 1 and keys[0] == "observed_at":
                polled = text[ended:at]
            if len(closers) == 2 and closers[1] == "]" and keys[0] == "flights":
                if text[ended] == "{":
                    elements.append((n_elements, text[ended:at]))
                n_elements += 1
        at = _SPACE.match(text, at).end()
    whole = f'{{"observed_at":{polled or "null"},"flights":[{",".join(flight for _, flight in elements)}]}}'
    return whole.encode(), [position for position, _ in elements]


@pandas_udf(StructType([StructField("value", BinaryType()), StructField("positions", ArrayType(IntegerType()))]))
def whole_part(payloads: pd.Series) -> pd.DataFrame:
    """:func:`whole_flights` of a column of payloads; null fields where there is nothing."""
    found = [whole_flights(bytes(payload)) or (None, None) for payload in payloads]
    return pd.DataFrame(found, columns=["value", "positions"])
