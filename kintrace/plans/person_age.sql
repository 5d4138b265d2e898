SELECT DISTINCT site, person_id,
       CAST(floor((20241231 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) / 10000) AS BIGINT)
           AS age
FROM person
