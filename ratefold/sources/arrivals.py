"""Settings for streams over files that payers deliver."""

# Spark's file streams skip, silently, whatever is a week older than the newest
# file.  Payers deliver late, so files of any age are taken.
MAX_FILE_AGE = "36500d"

# Bytes of new files that one micro-batch takes in.  Each batch has a fixed cost, so a stream
# that takes files one by one falls behind as their number grows.
BATCH_BYTES = 1 << 30


def batch_limit(files_per_batch: int | None, bytes_per_batch: int = BATCH_BYTES) -> dict[str, str]:
    """Options of a file stream that bound its micro-batches: by files when their number is
    given, otherwise by bytes, so that small files share a batch."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": str(files_per_batch)}
    return {"maxBytesPerTrigger": str(bytes_per_batch)}
