"""Run a corpus job from the command line: ``python -m samefolk.llm JOB DATA_DIR``."""

from samefolk.cli import main
from samefolk.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.extract_page_texts,
        jobs.learn_filters,
        jobs.score_quality,
        jobs.identify_languages,
        jobs.find_licenses,
        jobs.find_exact_duplicates,
        jobs.add_to_corpus,
        jobs.find_near_duplicates,
        jobs.find_neighbours,
        jobs.encode_and_decode,
        jobs.pack_documents,
        jobs.export_tokens,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
