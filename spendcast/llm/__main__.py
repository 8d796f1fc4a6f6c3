"""Command-line entry point for the corpus jobs: ``python -m spendcast.llm JOB DATA``."""

import sys

from spendcast.cli import main
from spendcast.llm import jobs

_JOBS = (
    jobs.archive_pages,
    jobs.identify_languages,
    jobs.judge_quality,
    jobs.group_similar_documents,
    jobs.remove_repeated_passages,
    jobs.fingerprint_documents,
    jobs.find_personal_data,
    jobs.resample_towards_benchmark,
    jobs.mix_sources,
    jobs.encode_documents,
    jobs.digest_encoded_documents,
    jobs.pack_documents,
    jobs.format_conversations,
    jobs.whiten_embeddings,
)
JOBS = {job.__name__: job for job in _JOBS}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
