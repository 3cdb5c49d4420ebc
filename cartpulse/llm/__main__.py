"""Command-line entry point for the corpus jobs: ``python -m cartpulse.llm --help``."""

from cartpulse.cli import main
from cartpulse.llm.bpe import encode_and_decode
from cartpulse.llm.html_extraction import extract_page_texts
from cartpulse.llm.lm_scoring import score_documents
from cartpulse.llm.near_duplicates import find_near_duplicates
from cartpulse.llm.packing import pack_documents
from cartpulse.llm.quality_rules import judge_quality
from cartpulse.llm.repeated_passages import measure_repeated_passages
from cartpulse.llm.sharding import shard_documents

JOBS = (
    extract_page_texts,
    judge_quality,
    find_near_duplicates,
    measure_repeated_passages,
    score_documents,
    encode_and_decode,
    pack_documents,
    shard_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
