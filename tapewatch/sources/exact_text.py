"""Lossless text reading: adds line positions and restores the leading BOM that Spark strips."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws


def read_exact_lines(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each line's original text as `value`, its position as `place`, and `extra_cols`.

    `text_df` must come directly from the text reader. `place` identifies the file, the split and
    the line within the split, so it distinguishes duplicate lines.
    """
    split = concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path")
    df = text_df.select(
        col(text_df.columns[0]).alias("value"), split.alias("place"), *extra_cols
    )
    return df.mapInArrow(_restore_split_lines, df.schema)


def _starts_with_bom(uri: str) -> bool:
    fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(uri, safe=":/@%")))
    with fs.open_input_stream(path) as stream:
        return stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8


def _restore_split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines within each split and restore any leading byte order mark.

    Relies on each split's lines reaching a task contiguously and in order.
    """
    current_split, line_count = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch["place"])
        run_ends = runs.run_ends.to_pylist()
        line_nums = np.arange(len(batch))
        bom_mask = np.zeros(len(batch), bool)
        for split, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            if split != current_split:
                current_split, line_count = split, 0
                bom_mask[start] = split.startswith("0 ") and _starts_with_bom(split[2:])
            line_nums[start:end] += line_count - start
            line_count += end - start
        values, splits, *extra_cols = batch.columns
        if bom_mask.any():
            values = pc.if_else(
                bom_mask, pc.utf8_replace_slice(values, 0, 0, "\ufeff"), values
            )
        sep = pa.scalar(" ", splits.type)
        positions = pc.binary_join_element_wise(
            pa.array(line_nums).cast(splits.type), splits, sep
        )
        yield pa.record_batch([values, positions, *extra_cols], schema=batch.schema)
