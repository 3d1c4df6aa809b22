"""Save and load fitted classifiers for reuse across runs. Each model is stored as a small Parquet table of arrays."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from spendloom.llm.byte_network import ByteNetwork
from spendloom.llm.deobfuscation import NoisyChannelCosts, Restorer
from spendloom.llm.toxicity import ToxicityModel


def _write(spark: SparkSession, path: str, arrays: Mapping[str, object]) -> None:
    def serialize_array(array: object) -> bytes:
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize_array(array)) for name, array in arrays.items()]
    spark.createDataFrame(rows, "name string, content binary").coalesce(
        1
    ).write.parquet(path)


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {
        name: np.load(io.BytesIO(content))
        for name, content in spark.read.parquet(path).collect()
    }


def save_quality_model(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Save the quality model to a new directory."""
    _write(spark, path, vars(network))


def load_quality_model(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a model saved by `save_quality_model`."""
    return ByteNetwork(**_read_arrays(spark, path))


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the toxicity model to a new directory."""
    arrays = {
        "costs": model.restorer.costs,
        "channel": list(vars(model.restorer.channel).values()),
        "terms": list(model.lexicon),
        "weights": list(model.lexicon.values()),
        "curve": [model.intercept, model.slope],
    }
    _write(spark, path, arrays)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity_model`."""
    arrays = _read_arrays(spark, path)
    lexicon = dict(
        zip(arrays["terms"].tolist(), arrays["weights"].tolist(), strict=True)
    )
    restorer = Restorer(arrays["costs"], NoisyChannelCosts(*arrays["channel"].tolist()))
    return ToxicityModel(restorer, lexicon, *arrays["curve"].tolist())
