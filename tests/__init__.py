"""Library test suite. Set TEST_DATA_DIR to the directory that contains the sample tables."""
