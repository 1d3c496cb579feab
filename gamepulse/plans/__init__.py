"""The warehouse models: staging, intermediate, marts, reports, serving, monitoring and quality."""
