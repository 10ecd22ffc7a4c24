"""Jobs that sample, validate and store positive (same-class) and negative (different-class) pairs.

Sampling is deterministic for a given seed, regardless of input order or partitioning. Jobs given
an ``index_dir`` (see ``index_images``) join directly against the images in that index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twinsight.functions.names import SPLITS
from twinsight.functions.vectors import is_valid_embedding
from twinsight.operators import samples, sampling
from twinsight.operators.inference import with_l1_distance, with_pair_embeddings
from twinsight.operators.sampling import DEFAULT_QUOTAS, PairSampler, Quota, Quotas
from twinsight.session import checkpoint, resolve_job_folder
from twinsight.sources.buckets import BucketedCopy
from twinsight.sources.folders import read_files
from twinsight.sources.image_index import read_by_id
from twinsight.sources.outputs import write_and_read, write_table
from twinsight.sources.pair_store import PairStore
from twinsight.sources.tables import read_table

# Each sample row is 32 KB, so use small row groups to limit Parquet writer and reader buffer sizes.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 128}


def sample_classes(
    spark: SparkSession, data_dir: str, quotas: Quotas = DEFAULT_QUOTAS, seed: int = 0
) -> DataFrame:
    """Randomly sample the classes used for positive pairs, without replacement."""
    return _create_pair_sampler(spark, data_dir, quotas, seed).classes(quotas)


def positive_pairs(
    spark: SparkSession, data_dir: str, quotas: Quotas = DEFAULT_QUOTAS, seed: int = 0
) -> DataFrame:
    """Sample two distinct images per sampled class. Single-image classes yield null IDs."""
    return _create_pair_sampler(spark, data_dir, quotas, seed).positives(quotas)


def sample_class_pairs(
    spark: SparkSession, data_dir: str, quotas: Quotas = DEFAULT_QUOTAS, seed: int = 0
) -> DataFrame:
    """Randomly sample unordered pairs of distinct classes, without replacement."""
    return _create_pair_sampler(spark, data_dir, quotas, seed).class_pairs(quotas)


def negative_pairs(
    spark: SparkSession, data_dir: str, quotas: Quotas = DEFAULT_QUOTAS, seed: int = 0
) -> DataFrame:
    """Sample one negative image pair for each randomly sampled pair of classes."""
    return _create_pair_sampler(spark, data_dir, quotas, seed).negatives(quotas)


def labelled_pairs(
    spark: SparkSession,
    data_dir: str,
    quotas: Quotas = DEFAULT_QUOTAS,
    seed: int = 0,
    id_column: str = "image_id",
    class_column: str = "class_key",
) -> DataFrame:
    """Sample labelled positive and negative pairs for each split, subject to fixed quotas."""
    images = read_table(spark, data_dir, "images")
    return PairSampler(images, seed, list(quotas), id_column, class_column).labelled(
        quotas
    )


def pairs_for_all_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample labelled pairs covering every class and write them to an ``image_pairs`` table."""
    sampler = PairSampler(read_table(spark, data_dir, "images"), seed)
    sampled_pairs = checkpoint(sampler.labelled(sampler.covering_quotas()))
    pair_id_expr = "4 * draw_no + 2 * label + int(split = 'test') AS pair_id"
    pairs = sampled_pairs.selectExpr(
        pair_id_expr, "split", "left_id", "right_id", "label"
    )
    write_table(
        pairs,
        resolve_job_folder(spark, out_dir, "pairs_for_all_classes"),
        "image_pairs",
    )
    return sampled_pairs


def build_pair_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folders: Sequence[str] | None = None,
    quotas: Quotas = DEFAULT_QUOTAS,
    seed: int = 0,
    inventory: str | None = None,
) -> DataFrame:
    """Sample shuffled train and test pairs from class directories and store them with pixel data.

    Files are read from the ``tree_files`` table, or from ``folders`` such as ``["train", "test"]``,
    which can be listed from their bucket's ``inventory``.
    """
    files = read_files(spark, data_dir, "tree_files", folders, inventory)
    folder = resolve_job_folder(spark, out_dir, "build_pair_sets")
    stored_pairs = samples.store_tree_pairs(files, folder, quotas, seed).load()
    pair_columns = ["left_path", "right_path", "left_class", "right_class"]
    return stored_pairs.select("split", "seq_no", *pair_columns, "label")


def shuffle_pairs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign sequence numbers to each split's stored pairs in a reproducible random order."""
    return sampling.shuffle(
        read_table(spark, data_dir, "image_pairs"), ["pair_id"], seed
    )


def pair_capacity(
    spark: SparkSession, data_dir: str, quotas: Quotas = DEFAULT_QUOTAS
) -> DataFrame:
    """Count each split's available pairs and the classes it shares with the other split."""
    return sampling.compute_pair_capacity(read_table(spark, data_dir, "images"), quotas)


def verification_set_distances(
    spark: SparkSession,
    data_dir: str,
    positives: int = 500,
    negatives: int = 700,
    seed: int = 0,
) -> DataFrame:
    """Sample verification pairs from the labelled ``embeddings`` table and compute L1 distances."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "image_id"
    )
    valid_embeddings = embeddings.filter(is_valid_embedding()).withColumn(
        "split", lit("all")
    )
    sampler = PairSampler(valid_embeddings, seed, ["all"], class_column="label")
    pairs = checkpoint(sampler.labelled({"all": Quota(positives, negatives)}))
    distances = with_l1_distance(with_pair_embeddings(pairs, embeddings))
    return distances.selectExpr(
        "label AS same_class", "draw_no", "left_id", "right_id", "l1"
    )


def validate_pair_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every stored pair before training and write invalid pairs to ``quarantine``."""
    pairs_with_status = checkpoint(
        samples.with_validation_status(*_read_pairs_and_images(spark, data_dir))
    )
    folder = resolve_job_folder(spark, out_dir, "validate_pair_sets")
    write_table(pairs_with_status.filter("verdict != 'ok'"), folder, "quarantine")
    return pairs_with_status.select("pair_id", "split", "verdict")


def build_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    label_base: int = 1,
    index_dir: str | None = None,
) -> DataFrame:
    """Write each valid pair with both tensors to ``samples`` and return checksums of the output.

    Invalid pairs are written to ``rejected_pairs``.
    """
    folder = resolve_job_folder(spark, out_dir, "build_samples")
    valid_samples = samples.validate_samples(
        *_read_pairs_and_images(spark, data_dir, index_dir), folder
    )
    tensors = samples.as_tensors(valid_samples, label_base)
    return samples.with_checksums(
        write_and_read(tensors, folder, "samples", **_SMALL_ROW_GROUP_OPTIONS)
    )


def pair_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saves: Sequence[str] = ("train", "test", "test"),
    index_dir: str | None = None,
) -> DataFrame:
    """Store train and test pairs with pixel data, and return the reloaded pairs with checksums.

    The splits in ``saves`` are written in order, each overwriting its previous version. The default
    writes both splits and then rewrites the test split. Pass one split to leave the other unchanged.
    """
    pairs, images = _read_pairs_and_images(spark, data_dir, index_dir)
    valid_samples = checkpoint(
        samples.build_valid_samples(pairs.filter(col("split").isin(*SPLITS)), images)
    )
    store = PairStore(spark, resolve_job_folder(spark, out_dir, "pair_store"))
    for split in saves:
        store.save_split(valid_samples, split)
    checksum_exprs = ["md5(left_pixels) AS left_md5", "md5(right_pixels) AS right_md5"]
    return store.load().selectExpr(
        "pair_id", "split", "left_id", "right_id", "label", *checksum_exprs
    )


def _create_pair_sampler(
    spark: SparkSession, data_dir: str, quotas: Quotas, seed: int
) -> PairSampler:
    return PairSampler(read_table(spark, data_dir, "images"), seed, list(quotas))


def _read_pairs_and_images(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> tuple[DataFrame, DataFrame | BucketedCopy]:
    images = read_by_id(spark, data_dir, "images", index_dir)
    return read_table(spark, data_dir, "image_pairs"), images
