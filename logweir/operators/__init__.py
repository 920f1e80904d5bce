"""DataFrame-to-DataFrame jobs: admission, decoding, storage, routing and reports."""
