-- Reference statement of this query for DuckDB, over the source tables as views.
SELECT source_file, MIN(source_line) AS first_line, COUNT(*) AS copies FROM incident_feed GROUP BY source_file, "incidentnumber", "exposurenumber", "id", "address", "incidentdate", "callnumber", "alarmdttm", "arrivaldttm", "closedttm", "city", "zipcode", "battalion", "stationarea", "box", "suppressionunits", "suppressionpersonnel", "emsunits", "emspersonnel", "otherunits", "otherpersonnel", "firstunitonscene", "estimatedpropertyloss", "estimatedcontentsloss", "firefatalities", "fireinjuries", "civilianfatalities", "civilianinjuries", "numberofalarms", "primarysituation", "mutualaid", "actiontakenprimary", "actiontakensecondary", "actiontakenother", "detectoralertedoccupants", "propertyuse", "areaoffireorigin", "ignitioncause", "ignitionfactorprimary", "ignitionfactorsecondary", "heatsource", "itemfirstignited", "humanfactorsassociatedwithignition", "structuretype", "structurestatus", "flooroffireorigin", "firespread", "noflamespread", "numberoffloorswithminimumdamage", "numberoffloorswithsignificantdamage", "numberoffloorswithheavydamage", "numberoffloorswithextremedamage", "detectorspresent", "detectortype", "detectoroperation", "detectoreffectiveness", "detectorfailurereason", "automaticextinguishingsystempresent", "automaticextinguishingsytemtype", "automaticextinguishingsytemperfomance", "automaticextinguishingsytemfailurereason", "numberofsprinklerheadsoperating", "supervisordistrict", "neighborhood_district", "point", "data_as_of", "data_loaded_at" HAVING COUNT(*) >= 2
