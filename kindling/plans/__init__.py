"""The fire-incident warehouse assembled from the generic operators.

* ``incident_schema`` - declared columns, types and model column lists
* ``ingest``          - cleansing the exports and loading them into raw
* ``warehouse``       - base and staging models, dimensions, fact, incremental refresh
* ``reports``         - star-schema reports
* ``quality_suite``   - the checks declared on the star
* ``feed_audit``      - audits of the export feed
* ``corrections``     - correction files kept as CSV text lines
* ``replay``          - replaying a log of daily runs in one pass
"""
