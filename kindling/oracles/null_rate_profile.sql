-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT 'incidentnumber' AS column_name, COUNT(*) FILTER (WHERE "incidentnumber" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "incidentnumber" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'exposurenumber' AS column_name, COUNT(*) FILTER (WHERE "exposurenumber" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "exposurenumber" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'id' AS column_name, COUNT(*) FILTER (WHERE "id" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "id" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'address' AS column_name, COUNT(*) FILTER (WHERE "address" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "address" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'incidentdate' AS column_name, COUNT(*) FILTER (WHERE "incidentdate" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "incidentdate" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'callnumber' AS column_name, COUNT(*) FILTER (WHERE "callnumber" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "callnumber" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'alarmdttm' AS column_name, COUNT(*) FILTER (WHERE "alarmdttm" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "alarmdttm" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'arrivaldttm' AS column_name, COUNT(*) FILTER (WHERE "arrivaldttm" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "arrivaldttm" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'closedttm' AS column_name, COUNT(*) FILTER (WHERE "closedttm" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "closedttm" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'city' AS column_name, COUNT(*) FILTER (WHERE "city" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "city" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'zipcode' AS column_name, COUNT(*) FILTER (WHERE "zipcode" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "zipcode" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'battalion' AS column_name, COUNT(*) FILTER (WHERE "battalion" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "battalion" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'stationarea' AS column_name, COUNT(*) FILTER (WHERE "stationarea" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "stationarea" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'box' AS column_name, COUNT(*) FILTER (WHERE "box" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "box" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'suppressionunits' AS column_name, COUNT(*) FILTER (WHERE "suppressionunits" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "suppressionunits" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'suppressionpersonnel' AS column_name, COUNT(*) FILTER (WHERE "suppressionpersonnel" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "suppressionpersonnel" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'emsunits' AS column_name, COUNT(*) FILTER (WHERE "emsunits" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "emsunits" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'emspersonnel' AS column_name, COUNT(*) FILTER (WHERE "emspersonnel" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "emspersonnel" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'otherunits' AS column_name, COUNT(*) FILTER (WHERE "otherunits" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "otherunits" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'otherpersonnel' AS column_name, COUNT(*) FILTER (WHERE "otherpersonnel" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "otherpersonnel" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'firstunitonscene' AS column_name, COUNT(*) FILTER (WHERE "firstunitonscene" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "firstunitonscene" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'estimatedpropertyloss' AS column_name, COUNT(*) FILTER (WHERE "estimatedpropertyloss" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "estimatedpropertyloss" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'estimatedcontentsloss' AS column_name, COUNT(*) FILTER (WHERE "estimatedcontentsloss" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "estimatedcontentsloss" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'firefatalities' AS column_name, COUNT(*) FILTER (WHERE "firefatalities" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "firefatalities" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'fireinjuries' AS column_name, COUNT(*) FILTER (WHERE "fireinjuries" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "fireinjuries" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'civilianfatalities' AS column_name, COUNT(*) FILTER (WHERE "civilianfatalities" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "civilianfatalities" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'civilianinjuries' AS column_name, COUNT(*) FILTER (WHERE "civilianinjuries" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "civilianinjuries" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberofalarms' AS column_name, COUNT(*) FILTER (WHERE "numberofalarms" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberofalarms" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'primarysituation' AS column_name, COUNT(*) FILTER (WHERE "primarysituation" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "primarysituation" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'mutualaid' AS column_name, COUNT(*) FILTER (WHERE "mutualaid" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "mutualaid" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'actiontakenprimary' AS column_name, COUNT(*) FILTER (WHERE "actiontakenprimary" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "actiontakenprimary" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'actiontakensecondary' AS column_name, COUNT(*) FILTER (WHERE "actiontakensecondary" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "actiontakensecondary" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'actiontakenother' AS column_name, COUNT(*) FILTER (WHERE "actiontakenother" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "actiontakenother" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectoralertedoccupants' AS column_name, COUNT(*) FILTER (WHERE "detectoralertedoccupants" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectoralertedoccupants" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'propertyuse' AS column_name, COUNT(*) FILTER (WHERE "propertyuse" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "propertyuse" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'areaoffireorigin' AS column_name, COUNT(*) FILTER (WHERE "areaoffireorigin" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "areaoffireorigin" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'ignitioncause' AS column_name, COUNT(*) FILTER (WHERE "ignitioncause" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "ignitioncause" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'ignitionfactorprimary' AS column_name, COUNT(*) FILTER (WHERE "ignitionfactorprimary" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "ignitionfactorprimary" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'ignitionfactorsecondary' AS column_name, COUNT(*) FILTER (WHERE "ignitionfactorsecondary" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "ignitionfactorsecondary" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'heatsource' AS column_name, COUNT(*) FILTER (WHERE "heatsource" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "heatsource" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'itemfirstignited' AS column_name, COUNT(*) FILTER (WHERE "itemfirstignited" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "itemfirstignited" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'humanfactorsassociatedwithignition' AS column_name, COUNT(*) FILTER (WHERE "humanfactorsassociatedwithignition" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "humanfactorsassociatedwithignition" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'structuretype' AS column_name, COUNT(*) FILTER (WHERE "structuretype" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "structuretype" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'structurestatus' AS column_name, COUNT(*) FILTER (WHERE "structurestatus" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "structurestatus" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'flooroffireorigin' AS column_name, COUNT(*) FILTER (WHERE "flooroffireorigin" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "flooroffireorigin" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'firespread' AS column_name, COUNT(*) FILTER (WHERE "firespread" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "firespread" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'noflamespread' AS column_name, COUNT(*) FILTER (WHERE "noflamespread" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "noflamespread" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberoffloorswithminimumdamage' AS column_name, COUNT(*) FILTER (WHERE "numberoffloorswithminimumdamage" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberoffloorswithminimumdamage" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberoffloorswithsignificantdamage' AS column_name, COUNT(*) FILTER (WHERE "numberoffloorswithsignificantdamage" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberoffloorswithsignificantdamage" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberoffloorswithheavydamage' AS column_name, COUNT(*) FILTER (WHERE "numberoffloorswithheavydamage" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberoffloorswithheavydamage" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberoffloorswithextremedamage' AS column_name, COUNT(*) FILTER (WHERE "numberoffloorswithextremedamage" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberoffloorswithextremedamage" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectorspresent' AS column_name, COUNT(*) FILTER (WHERE "detectorspresent" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectorspresent" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectortype' AS column_name, COUNT(*) FILTER (WHERE "detectortype" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectortype" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectoroperation' AS column_name, COUNT(*) FILTER (WHERE "detectoroperation" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectoroperation" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectoreffectiveness' AS column_name, COUNT(*) FILTER (WHERE "detectoreffectiveness" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectoreffectiveness" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'detectorfailurereason' AS column_name, COUNT(*) FILTER (WHERE "detectorfailurereason" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "detectorfailurereason" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'automaticextinguishingsystempresent' AS column_name, COUNT(*) FILTER (WHERE "automaticextinguishingsystempresent" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "automaticextinguishingsystempresent" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'automaticextinguishingsytemtype' AS column_name, COUNT(*) FILTER (WHERE "automaticextinguishingsytemtype" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "automaticextinguishingsytemtype" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'automaticextinguishingsytemperfomance' AS column_name, COUNT(*) FILTER (WHERE "automaticextinguishingsytemperfomance" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "automaticextinguishingsytemperfomance" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'automaticextinguishingsytemfailurereason' AS column_name, COUNT(*) FILTER (WHERE "automaticextinguishingsytemfailurereason" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "automaticextinguishingsytemfailurereason" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'numberofsprinklerheadsoperating' AS column_name, COUNT(*) FILTER (WHERE "numberofsprinklerheadsoperating" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "numberofsprinklerheadsoperating" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'supervisordistrict' AS column_name, COUNT(*) FILTER (WHERE "supervisordistrict" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "supervisordistrict" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'neighborhood_district' AS column_name, COUNT(*) FILTER (WHERE "neighborhood_district" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "neighborhood_district" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'point' AS column_name, COUNT(*) FILTER (WHERE "point" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "point" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'data_as_of' AS column_name, COUNT(*) FILTER (WHERE "data_as_of" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "data_as_of" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'data_loaded_at' AS column_name, COUNT(*) FILTER (WHERE "data_loaded_at" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "data_loaded_at" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
UNION ALL SELECT 'data_loaded_at_dttm' AS column_name, COUNT(*) FILTER (WHERE "data_loaded_at_dttm" IS NULL) AS null_rows, COUNT(*) AS total_rows, CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE "data_loaded_at_dttm" IS NULL) AS DOUBLE) / COUNT(*) ELSE 0.0 END AS null_share FROM incident_raw
