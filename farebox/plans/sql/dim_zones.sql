SELECT locationid, borough, zone, replace(service_zone, 'Boro Zone', 'Green Zone') AS service_zone
FROM taxi_zones
