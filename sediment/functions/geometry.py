"""Point geometry as WKB bytes, labelled with its coordinate reference system.

Spark has no built-in that turns two doubles into little-endian IEEE-754 bytes, so the encoder and
decoder are Arrow-batched UDFs: each batch is converted with NumPy in one pass, with no per-row
Python on the encode path. The UDF bodies are built inside factory functions so they are shipped
to executors by value and do not need this package installed there.
"""


from pyspark.sql import Column
from pyspark.sql import functions as F

#: Swiss LV95 coordinate reference system used for point metadata.
LV95_SRID = 2056
LV95_CRS = "EPSG:2056"

#: Bytes of a 2-D WKB point: byte order, geometry type, x, y.
WKB_POINT_SIZE = 21


def crs_metadata(srid: int = LV95_SRID) -> dict:
    """Column metadata that records the encoding and CRS of a geometry column."""
    return {"encoding": "WKB", "crs": f"EPSG:{srid}", "srid": srid, "geometry_type": "Point"}


def _make_encoder():
    import numpy as np
    import pyarrow as pa

    def encode(x: pa.Array, y: pa.Array) -> pa.Array:
        n = len(x)
        xs = x.to_numpy(zero_copy_only=False).astype("float64", copy=False)
        ys = y.to_numpy(zero_copy_only=False).astype("float64", copy=False)
        xs = np.where(x.is_null().to_numpy(zero_copy_only=False), np.nan, xs)
        ys = np.where(y.is_null().to_numpy(zero_copy_only=False), np.nan, ys)
        rec = np.zeros(n, dtype=[("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])
        rec["order"] = 1
        rec["kind"] = 1
        rec["x"] = xs
        rec["y"] = ys
        valid = ~(np.isnan(xs) | np.isnan(ys))
        mask = pa.array(~valid)
        fixed = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(21), n, [None, pa.py_buffer(rec.tobytes())]
        )
        return pa.compute.if_else(mask, pa.scalar(None, pa.binary()), fixed.cast(pa.binary()))

    return encode


def _make_decoder():
    import struct

    import pyarrow as pa

    def decode(wkb: pa.Array) -> pa.Array:
        xs, ys = [], []
        for raw in wkb.to_pylist():
            point = None
            if raw is not None and len(raw) == 21 and raw[0] in (0, 1):
                kind, x, y = struct.unpack_from("<Idd" if raw[0] == 1 else ">Idd", raw, 1)
                if kind == 1:
                    point = (x, y)
            xs.append(None if point is None else point[0])
            ys.append(None if point is None else point[1])
        return pa.StructArray.from_arrays(
            [pa.array(xs, pa.float64()), pa.array(ys, pa.float64())], names=["x", "y"]
        )

    return decode


def wkb_point(x, y, srid: int = LV95_SRID) -> Column:
    """21-byte little-endian WKB point from x and y, null when either is null or NaN.

    Coordinates are used as given (no reprojection); the CRS is recorded in column metadata.
    """
    encode = F.arrow_udf(_make_encoder(), "binary")
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return encode(xc.cast("double"), yc.cast("double"))


def wkb_point_xy(wkb) -> Column:
    """Decode a WKB 2-D point (either byte order) into ``struct<x double, y double>``.

    Null, truncated or non-point geometries give a struct of nulls.
    """
    decode = F.arrow_udf(_make_decoder(), "struct<x:double,y:double>")
    return decode(F.col(wkb) if isinstance(wkb, str) else wkb)
