"""DataFrame operators of the load: extraction and sampling, line validation, dimension
builds, surrogate keys, dimension merges, fact builds and data-quality audits."""
