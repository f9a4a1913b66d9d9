"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "candidate_manifest": "object_key STRING, edition STRING, listed_at TIMESTAMP",
    "native_manifest": "object_key STRING",
    "structure_files": "object_key STRING, body STRING, modified_at TIMESTAMP",
    "score_reports": "path STRING, edition STRING, body STRING, modified_at TIMESTAMP",
    "extractor_runs": (
        "run_id BIGINT, object_key STRING, stdout STRING, exit_code INT, finished_at TIMESTAMP"
    ),
    "stored_candidates": (
        "candidate_id STRING, protein_id STRING, contact_map BINARY, "
        "candidate_source STRING, score DOUBLE"
    ),
    "image_files": "path STRING, content BINARY, modified_at TIMESTAMP",
    "stored_predictions": "candidate_id STRING, prediction INT",
    "lookup_requests": (
        "request_id BIGINT, target_text STRING, wanted_class INT, requested_at TIMESTAMP"
    ),
    "network_filters": "filter_no BIGINT, bias DOUBLE, kernel ARRAY<DOUBLE>",
    "saved_classifier": "label BIGINT, intercept DOUBLE, coefficients ARRAY<DOUBLE>",
}

CANDIDATE_COLUMNS = (
    "candidate_id",
    "protein_id",
    "contact_map",
    "candidate_source",
    "score",
)
