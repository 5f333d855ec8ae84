-- with: employee_roster
-- Active headcount per clinical flag and gender.
SELECT CLINICAL_FLAG AS clinical_flag, GENDER_DESC AS gender,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY CLINICAL_FLAG, GENDER_DESC
