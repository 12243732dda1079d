SELECT Rndrng_NPI, Rndrng_Prvdr_Last_Org_Name, Rndrng_Prvdr_First_Name, Rndrng_Prvdr_MI,
    Rndrng_Prvdr_Crdntls, Rndrng_Prvdr_Gndr, Rndrng_Prvdr_Ent_Cd, Rndrng_Prvdr_St1, Rndrng_Prvdr_City,
    Rndrng_Prvdr_State_Abrvtn, Rndrng_Prvdr_Zip5, HCPCS_Cd, HCPCS_Desc, Tot_Srvcs, Tot_Benes,
    Avg_Sbmtd_Chrg, Avg_Mdcr_Alowd_Amt, Avg_Mdcr_Pymt_Amt
FROM provider_lines
