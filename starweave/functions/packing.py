"""Binary serialization for list columns that are only read inside tasks.

Spark converts lists between its row format and Arrow element by element, but copies bytes in bulk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starweave.functions.arrays import combine_chunks

# Null bitmask, with one bit per struct field.
_NULLS = "_nulls"


def pack_lists(lists: pa.Array) -> pa.Array:
    """Serialize lists of numbers or numeric structs to binary. Only struct fields may be null."""
    values = lists.flatten()
    offsets = lists.offsets.to_numpy()
    if pa.types.is_struct(values.type):
        items = np.zeros(len(values), _item_dtype(values.type))
        for bit, (field, column) in enumerate(
            zip(values.type, values.flatten(), strict=True)
        ):
            if column.null_count:
                items[_NULLS][column.is_null().to_numpy(zero_copy_only=False)] |= (
                    1 << bit
                )
                column = column.fill_null(pa.scalar(0).cast(field.type))
            items[field.name] = column.to_numpy(zero_copy_only=False)
    else:
        items = values.to_numpy()
    bounds = pa.array((offsets - offsets[0]).astype(np.int64) * items.itemsize).cast(
        pa.int32()
    )
    buffers = [None, bounds.buffers()[1], pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_lists(
    column: pa.Array | pa.ChunkedArray, list_type: pa.ListType
) -> pa.Array:
    """Deserialize the output of `pack_lists` into lists of type `list_type`."""
    # Cast to `binary` to guarantee 32-bit offsets; Arrow's large types use 64-bit offsets.
    column = combine_chunks(column).cast(pa.binary())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(column) + 1, 4 * column.offset)
    items = np.frombuffer(
        data[bounds[0] : bounds[-1]], _item_dtype(list_type.value_type)
    )
    if pa.types.is_struct(list_type.value_type):
        fields = list(list_type.value_type)
        nulls = np.ascontiguousarray(items[_NULLS])
        masks = (
            nulls >> bit & 1 > 0 if nulls.any() else None for bit in range(len(fields))
        )
        children = [
            pa.array(items[f.name].copy(), mask=mask) for f, mask in zip(fields, masks)
        ]
        values = pa.StructArray.from_arrays(children, fields=fields)
    else:
        values = pa.array(items)
    return pa.ListArray.from_arrays(
        (bounds - bounds[0]) // items.itemsize, values, list_type
    )


def _item_dtype(arrow_type: pa.DataType) -> np.dtype:
    if not pa.types.is_struct(arrow_type):
        return np.dtype(arrow_type.to_pandas_dtype())
    fields = [(field.name, field.type.to_pandas_dtype()) for field in arrow_type]
    return np.dtype([*fields, (_NULLS, np.min_scalar_type(2 ** len(fields) - 1))])
