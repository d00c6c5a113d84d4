"""Library tests. All people, places and offences in the test data are fictional."""
