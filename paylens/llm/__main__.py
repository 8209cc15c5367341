"""Command-line entry point for the corpus jobs: ``python -m paylens.llm list``."""

from paylens.cli import main
from paylens.llm import jobs

SECTIONS = {
    "Extracting and cleaning": (jobs.page_texts, jobs.documents_without_boilerplate),
    "Judging documents": (
        jobs.document_languages,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.document_licenses,
        jobs.document_near_duplicates,
        jobs.document_contamination,
    ),
    "Training examples": (
        jobs.formatted_conversations,
        jobs.packed_conversations,
        jobs.packed_documents,
    ),
}

if __name__ == "__main__":
    main(sections=SECTIONS)
